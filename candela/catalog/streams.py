"""Continuous jobs run over the landed tables.

A stream needs files that arrive over time. A table is landed as files in the
order of its arrival times, in two halves: the stream runs on the first half,
stops, and is started again from its checkpoint after the second half arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.session import work_dir
from candela.sources.storage import move_in_order
from candela.sources.tables import load
from candela.streaming import alerts, ingest, landing, trade_bars


def _land(rows: DataFrame, order_col: str, staging: str, source: str, first_number: int) -> int:
    """Write ``rows`` and move the files to ``source`` as the next ones to arrive; returns their number."""
    rows.repartitionByRange(order_col).sortWithinPartitions(order_col).write.parquet(staging)
    return move_in_order(rows.sparkSession, staging, source, first_number)


def _run_twice(spark, table, order_col, label, start):
    base = work_dir(spark, label)
    source = f"{base}/source"
    arrived = F.unix_micros(order_col)
    middle = table.select(F.percentile_approx(arrived, 0.5)).first()[0]
    late = F.coalesce(arrived > F.lit(middle), F.lit(True))
    n = _land(table.filter(~late), order_col, f"{base}/first", source, 0)
    start(source, f"{base}/out", f"{base}/checkpoint")
    _land(table.filter(late), order_col, f"{base}/second", source, n)
    start(source, f"{base}/out", f"{base}/checkpoint")
    return f"{base}/out"


def stream_insert_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily table, fed by a restarted stream of deliveries."""
    feed = load(spark, sf_dir, "daily_bar_feed")
    out = _run_twice(spark, feed, "fetched_at", "stream_daily", lambda s, o, c: ingest.insert_only_stream(spark, s, o, c))
    return ingest.read_insert_only_table(spark, out)


def stream_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The hourly table, fed by a restarted stream in which the newest delivery of a bar wins."""
    feed = load(spark, sf_dir, "hourly_bar_feed")
    out = _run_twice(spark, feed, "fetched_at", "stream_hourly", lambda s, o, c: ingest.upsert_stream(spark, s, o, c))
    return ingest.read_upsert_table(spark, out)


def stream_trade_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly bars built from a restarted stream of trades, revised by late ones."""
    trades = load(spark, sf_dir, "trade_ticks")
    out = _run_twice(spark, trades, "received_at", "stream_trades", lambda s, o, c: trade_bars.trade_bar_stream(spark, s, o, c))
    return trade_bars.read_trade_bars(spark, out)


def stream_payload_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bars of API responses, landed by a restarted stream."""
    payloads = load(spark, sf_dir, "bar_payloads")
    out = _run_twice(spark, payloads, "requested_at", "stream_payloads", lambda s, o, c: landing.payload_stream(spark, s, o, c))
    return landing.read_landed(spark, out)


def volume_spike_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly bars with unusual volume, flagged by a restarted stream."""
    feed = load(spark, sf_dir, "hourly_bar_feed")
    out = _run_twice(spark, feed, "fetched_at", "stream_spikes", lambda s, o, c: alerts.volume_spike_stream(spark, s, o, c))
    return alerts.read_alerts(spark, out)
