"""Building OHLCV bars from trades, and rolling bars up to longer periods.

Trades of one symbol may be a large share of all rows, so nothing here groups
raw trades by series alone: de-duplication shuffles on ``trade_id`` (spread
evenly), and bar building groups by ``(series, period)`` with map-side partial
aggregation, so each task sends at most one partial bar per series and period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.schema import BAR_COLUMNS, TRADE_SCHEMA

PERIODS = {"day": "1 day", "hour": "1 hour"}


def dedupe_trades(trades: DataFrame) -> DataFrame:
    """One row per ``trade_id``; rows that landed twice are whole-row copies."""
    return trades.dropDuplicates(["trade_id"]).select(*[f.name for f in TRADE_SCHEMA.fields])


def valid_trades(trades: DataFrame) -> DataFrame:
    """Trades that can form a bar: a positive price (bad prints of 0 are dropped)."""
    return trades.filter(F.col("price") > 0)


def _period_end(start: Column, period: str) -> Column:
    return start + F.expr(f"INTERVAL {PERIODS[period]}")


def ohlcv_aggregates(ts: str = "ts", price: str = "price", size: str = "size", tiebreak: str = "trade_id") -> list[Column]:
    """Aggregates of one bar; open and close break time ties by the smaller and larger trade id."""
    order = F.struct(F.col(ts), F.col(tiebreak))
    return [
        F.min(ts).alias("time_open"),
        F.max(ts).alias("time_close"),
        F.min_by(price, order).alias("price_open"),
        F.max(price).alias("price_high"),
        F.min(price).alias("price_low"),
        F.max_by(price, order).alias("price_close"),
        F.sum(size).alias("volume_traded"),
        F.count(F.lit(1)).alias("trades_count"),
    ]


def build_bars(trades: DataFrame, period: str = "day", dedupe: bool = True) -> DataFrame:
    """OHLCV bars per series and UTC ``period`` ("day" or "hour") from raw trades.

    Copies of a trade count once; arrival time is ignored. Periods without a
    valid trade have no bar.
    """
    src = valid_trades(trades)
    if dedupe:
        src = src.dropDuplicates(["trade_id"])
    start = F.date_trunc(period, F.col("ts"))
    bars = src.groupBy("asset_pair", start.alias("time_period_start")).agg(*ohlcv_aggregates())
    return bars.withColumn("time_period_end", _period_end(F.col("time_period_start"), period)).select(*BAR_COLUMNS)


def rollup_bars(bars: DataFrame, period: str = "day") -> DataFrame:
    """Roll shorter bars up into ``period`` bars per series.

    Open comes from the earliest bar and close from the latest (NULL if NULL
    there); high, low and volume ignore NULLs; trade counts add up.
    """
    start = F.date_trunc(period, F.col("time_period_start"))
    aggs = [
        F.min("time_open").alias("time_open"),
        F.max("time_close").alias("time_close"),
        F.min_by("price_open", "time_period_start").alias("price_open"),
        F.max("price_high").alias("price_high"),
        F.min("price_low").alias("price_low"),
        F.max_by("price_close", "time_period_start").alias("price_close"),
        F.sum("volume_traded").alias("volume_traded"),
        F.sum("trades_count").alias("trades_count"),
    ]
    out = bars.groupBy("asset_pair", start.alias("time_period_start")).agg(*aggs)
    return out.withColumn("time_period_end", _period_end(F.col("time_period_start"), period)).select(*BAR_COLUMNS)


def newest_bars(deliveries: DataFrame) -> DataFrame:
    """One row per keyed bar: that of its newest delivery."""
    rest = [c for c in BAR_COLUMNS if c not in ("asset_pair", "time_period_start")]
    newest = F.max(F.struct("fetched_at", *rest)).alias("newest")
    keyed = deliveries.dropna(subset=["asset_pair", "time_period_start"])
    return keyed.groupBy("asset_pair", "time_period_start").agg(newest).select("asset_pair", "time_period_start", "newest.*").select(*BAR_COLUMNS)


def fill_missing_hours(bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Hourly ``bars`` plus bars built from ``trades`` for the hours that each series lacks, with ``bar_source``.

    Only hours between a series' first and last bar are filled. The missing
    hours are found first, so that only their trades are de-duplicated and
    grouped.
    """
    key = ["asset_pair", "time_period_start"]
    spans = bars.groupBy("asset_pair").agg(F.min("time_period_start").alias("first"), F.max("time_period_start").alias("last"))
    hours = spans.select("asset_pair", "first", F.explode(F.sequence(F.date_trunc("hour", "first"), F.col("last"), F.expr("INTERVAL 1 hour"))).alias("time_period_start"))
    missing = hours.filter("time_period_start >= first").select(*key).join(bars.select(*key), key, "left_anti")
    of_missing = trades.withColumn("time_period_start", F.date_trunc("hour", "ts")).join(missing, key, "left_semi")
    built = build_bars(of_missing.drop("time_period_start"), "hour")
    return bars.withColumn("bar_source", F.lit("feed")).unionByName(built.withColumn("bar_source", F.lit("trades")))
