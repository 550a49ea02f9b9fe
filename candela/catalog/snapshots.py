"""Snapshot queries: bar revision history and versioned indicator tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.catalog.common import daily_bars
from candela.operators import indicators as ind
from candela.operators import snapshot as snap
from candela.operators.deliveries import first_delivery_bars
from candela.operators.staging import staged_series
from candela.plans import analytics as an
from candela.plans import history as hist
from candela.plans.ingest import feed_between
from candela.session import work_dir
from candela.sources.tables import load

TWO_RUNS = ["2024-03-01 09:00:00", "2024-03-05 09:00:00"]
REPLAY_FIRST, REPLAY_LAST = "2024-01-16", "2024-04-01"
AS_OF_INSTANT = "2024-03-02 12:00:00"
INDICATOR_RUNS = ["2024-03-01 00:00:00", "2024-04-02 00:00:00"]


def scd2_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Bar revision history over two runs; keys missing from a run stay open."""
    feed = load(spark, root, "daily_bar_feed")
    return hist.run_snapshots(spark, feed, TWO_RUNS, work_dir(spark, "bar_history"), hard_deletes=False)


def scd2_hard_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Bar revision history over two runs, closing keys that left the source."""
    feed = load(spark, root, "daily_bar_feed")
    return hist.run_snapshots(spark, feed, TWO_RUNS, work_dir(spark, "bar_history"), hard_deletes=True)


def snapshot_replay(spark: SparkSession, root: str) -> DataFrame:
    """The full bar revision history from one snapshot run per day, applied in order."""
    feed = load(spark, root, "daily_bar_feed")
    runs = hist.daily_run_times(REPLAY_FIRST, REPLAY_LAST)
    return hist.run_snapshots(spark, feed, runs, work_dir(spark, "bar_history"), hard_deletes=True)


def snapshot_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Bar values the revision history held at noon on 2 March 2024."""
    versions = snapshot_replay(spark, root)
    return snap.as_of(versions, AS_OF_INSTANT).select(
        "asset_pair", "time_period_start", "price_close", "volume_traded", "updated_at"
    )


def _indicator_snapshot(spark: SparkSession, root: str, name: str, build) -> DataFrame:
    feed = load(spark, root, "daily_bar_feed")
    base = work_dir(spark, f"snapshot_{name}")
    cols = an.INDICATOR_TABLES[name]
    for run_at in INDICATOR_RUNS:
        bars = staged_series(first_delivery_bars(feed_between(feed, end=run_at)))
        table = build(bars).select(*cols)
        an.snapshot_indicator(spark, table, base, run_at, hard_deletes=True)
    return an.indicator_history(spark, table, base).read().select(*cols, "updated_at", "valid_from", "valid_to")


def snapshot_moving_avg(spark: SparkSession, root: str) -> DataFrame:
    """Versioned moving-average table over two runs; a key's version never changes."""
    return _indicator_snapshot(spark, root, "moving_avg", ind.moving_avg)


def snapshot_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Versioned volatility table over two runs."""
    return _indicator_snapshot(spark, root, "volatility", ind.volatility)


def snapshot_rsi(spark: SparkSession, root: str) -> DataFrame:
    """Versioned RSI table over two runs."""
    return _indicator_snapshot(spark, root, "rsi", ind.rsi)


def snapshot_volume_trend(spark: SparkSession, root: str) -> DataFrame:
    """Versioned volume-trend table over two runs."""
    return _indicator_snapshot(spark, root, "volume_trend", ind.volume_trend)
