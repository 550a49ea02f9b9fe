"""Bar-building queries over raw trades and hourly bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.catalog.common import HOURLY_BARS_CTE, hourly_bars
from candela.operators import bars as ops
from candela.sources.storage import VersionedTable
from candela.sources.tables import load
from candela.session import work_dir


def bars_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily OHLCV bars per series from raw trades."""
    return ops.build_bars(load(spark, root, "trade_ticks"), "day")


def bars_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly OHLCV bars per series from raw trades."""
    return ops.build_bars(load(spark, root, "trade_ticks"), "hour")


def daily_from_hourly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Current hourly bars rolled up into daily bars per series."""
    return ops.rollup_bars(hourly_bars(spark, root), "day")


def dedupe_trades(spark: SparkSession, root: str) -> DataFrame:
    """One row per trade id, written as a table and read back."""
    table = VersionedTable(spark, work_dir(spark, "trades_once"))
    table.replace(ops.dedupe_trades(load(spark, root, "trade_ticks")))
    return table.read()


def hourly_gap_repair(spark: SparkSession, root: str) -> DataFrame:
    """The hourly table with hours that no delivery brought built from trades, written and read back."""
    delivered = ops.newest_bars(load(spark, root, "hourly_bar_feed"))
    table = VersionedTable(spark, work_dir(spark, "hourly_repaired"))
    table.replace(ops.fill_missing_hours(delivered, load(spark, root, "trade_ticks")))
    return table.read()


def _trade_bars_sql(unit: str) -> str:
    return f"""
WITH t AS (SELECT DISTINCT * FROM trade_ticks WHERE price > 0)
SELECT date_trunc('{unit}', ts AT TIME ZONE 'UTC') AS time_period_start,
  date_trunc('{unit}', ts AT TIME ZONE 'UTC') + INTERVAL 1 {unit} AS time_period_end,
  min(ts) AS time_open, max(ts) AS time_close,
  first(price ORDER BY ts, trade_id) AS price_open, max(price) AS price_high, min(price) AS price_low,
  first(price ORDER BY ts DESC, trade_id DESC) AS price_close,
  sum(size) AS volume_traded, count(*) AS trades_count, asset_pair
FROM t GROUP BY asset_pair, date_trunc('{unit}', ts AT TIME ZONE 'UTC')"""


BARS_DAILY_SQL = _trade_bars_sql("day")
BARS_HOURLY_SQL = _trade_bars_sql("hour")

DAILY_FROM_HOURLY_BARS_SQL = f"""
WITH {HOURLY_BARS_CTE}
SELECT date_trunc('day', time_period_start AT TIME ZONE 'UTC') AS time_period_start,
  date_trunc('day', time_period_start AT TIME ZONE 'UTC') + INTERVAL 1 day AS time_period_end,
  min(time_open) AS time_open, max(time_close) AS time_close,
  first(price_open ORDER BY time_period_start) AS price_open, max(price_high) AS price_high,
  min(price_low) AS price_low, first(price_close ORDER BY time_period_start DESC) AS price_close,
  sum(volume_traded) AS volume_traded, sum(trades_count) AS trades_count, asset_pair
FROM hourly GROUP BY asset_pair, date_trunc('day', time_period_start AT TIME ZONE 'UTC')"""

DEDUPE_TRADES_SQL = "SELECT DISTINCT * FROM trade_ticks"

HOURLY_GAP_REPAIR_SQL = f"""
WITH {HOURLY_BARS_CTE},
spans AS (SELECT asset_pair, min(time_period_start) AS first_start, max(time_period_start) AS last_start FROM hourly GROUP BY asset_pair),
built AS (SELECT * REPLACE (time_period_start AT TIME ZONE 'UTC' AS time_period_start, time_period_end AT TIME ZONE 'UTC' AS time_period_end) FROM ({BARS_HOURLY_SQL}))
SELECT * EXCLUDE (fetched_at), 'feed' AS bar_source FROM hourly
UNION ALL
SELECT built.*, 'trades' FROM built JOIN spans USING (asset_pair)
WHERE time_period_start BETWEEN first_start AND last_start
  AND NOT EXISTS (SELECT 1 FROM hourly h WHERE h.asset_pair = built.asset_pair AND h.time_period_start = built.time_period_start)"""
