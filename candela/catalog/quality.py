"""Data tests, bar validation and the jobs they gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import quality as qa
from candela.operators.staging import STAGED_COLUMNS, stage_daily_bars
from candela.plans import analytics as an
from candela.plans.daily import run_daily_analytics, run_from_responses
from candela.plans.forecasting import refresh_forecast
from candela.plans.ingest import feed_between, merged_daily_raw
from candela.session import work_dir
from candela.sources.storage import VersionedTable
from candela.sources.tables import load


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every staged daily column, in one pass."""
    return qa.not_null_counts(stage_daily_bars(load(spark, root, "daily_bar_feed")), STAGED_COLUMNS)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Series-and-date keys of the staged daily rows that occur more than once."""
    return qa.unique_check(stage_daily_bars(load(spark, root, "daily_bar_feed")), ["asset_pair", "date"], "date")


def validate_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily delivery rows that break a bar rule, with the first failing reason; clean rows are written."""
    clean, bad = qa.validate_bars(load(spark, root, "daily_bar_feed"))
    base = work_dir(spark, "validated")
    VersionedTable(spark, f"{base}/clean").replace(clean)
    quarantine = VersionedTable(spark, f"{base}/quarantine")
    quarantine.replace(bad)
    return quarantine.read()


def _raw_indicator_tables(spark: SparkSession, root: str, base: str):
    raw = merged_daily_raw(load(spark, root, "daily_bar_feed"))
    return an.write_indicator_tables(spark, an.stage_all_rows(raw), f"{base}/tables")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The nine data tests on indicator tables built from the raw daily table, written as a table."""
    base = work_dir(spark, "quality")
    tables = _raw_indicator_tables(spark, root, base)
    rep = VersionedTable(spark, f"{base}/report")
    rep.replace(an.quality_report(tables))
    return rep.read()


def quality_gated_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Run the nine tests, then take the four indicator snapshots only if all pass."""
    base = work_dir(spark, "gated")
    tables = _raw_indicator_tables(spark, root, base)
    gate = an.gated_snapshots(spark, tables, f"{base}/report", f"{base}/snapshots", F.current_timestamp())
    rows = [(name, gate.failed_checks, gate.applied) for name in an.SNAPSHOT_NAMES]
    return spark.createDataFrame(rows, "snapshot_name string, failed_checks bigint, applied boolean")


def daily_analytics(spark: SparkSession, root: str) -> DataFrame:
    """The daily analytics job; returns its quality report."""
    return run_daily_analytics(spark, load(spark, root, "daily_bar_feed"), work_dir(spark, "daily_analytics")).report


def daily_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole daily run from API responses; returns the four indicator tables side by side."""
    return run_from_responses(spark, load(spark, root, "bar_payloads"), work_dir(spark, "daily_run"))["indicators"].select(*an.WIDE_COLUMNS)


def indicator_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the four indicator tables from stored daily bars; returns them side by side."""
    return an.refresh_indicators(spark, load(spark, root, "daily_bar_feed"), work_dir(spark, "indicators"))


def incremental_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Indicators built from deliveries before 1 March, then updated with the later ones only."""
    feed = load(spark, root, "daily_bar_feed")
    base = work_dir(spark, "incremental")
    an.full_build(spark, feed_between(feed, end="2024-03-01 00:00:00"), f"{base}/bars", f"{base}/indicators")
    out = an.incremental_update(spark, f"{base}/bars", f"{base}/indicators", feed_between(feed, start="2024-03-01 00:00:00"))
    return out.select(
        "asset_pair", "date", "price_close", "ma_7_day", "ma_30_day", "volatility_7_day", "volatility_30_day", "rsi_14_day"
    )


_STAGED = """
staged AS (SELECT CAST(time_period_end AT TIME ZONE 'UTC' AS DATE) AS date, * FROM daily_bar_feed)"""

CHECK_NOT_NULL_SQL = f"""
WITH {_STAGED}
SELECT column_name, failures, failures = 0 AS passed FROM (
  UNPIVOT (
    SELECT count(*) - count(date) AS "date", count(*) - count(time_open) AS time_open,
      count(*) - count(time_close) AS time_close, count(*) - count(price_open) AS price_open,
      count(*) - count(price_high) AS price_high, count(*) - count(price_low) AS price_low,
      count(*) - count(price_close) AS price_close, count(*) - count(volume_traded) AS volume_traded,
      count(*) - count(trades_count) AS trades_count, count(*) - count(asset_pair) AS asset_pair
    FROM staged
  ) ON COLUMNS(*) INTO NAME column_name VALUE failures
)"""

CHECK_UNIQUE_SQL = f"""
WITH {_STAGED},
d AS (SELECT asset_pair, date FROM staged WHERE asset_pair IS NOT NULL AND date IS NOT NULL
      GROUP BY asset_pair, date HAVING count(*) > 1)
SELECT 'date' AS column_name, count(*) AS failures, count(*) = 0 AS passed FROM d"""

VALIDATE_BARS_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN time_period_start IS NULL OR asset_pair IS NULL THEN 'null_key'
    WHEN time_period_end IS NULL OR time_period_end <> time_period_start + INTERVAL 1 day THEN 'bad_period'
    WHEN price_open IS NULL OR price_high IS NULL OR price_low IS NULL OR price_close IS NULL THEN 'null_price'
    WHEN price_high < price_low OR price_open < price_low OR price_open > price_high
      OR price_close < price_low OR price_close > price_high THEN 'bad_range'
    WHEN price_open <= 0 OR price_high <= 0 OR price_low <= 0 OR price_close <= 0
      OR coalesce(volume_traded < 0, false) OR coalesce(trades_count < 0, false) THEN 'negative'
  END AS reason
  FROM daily_bar_feed
) WHERE reason IS NOT NULL"""

QUALITY_REPORT_SQL = """
WITH raw AS (
  SELECT * FROM daily_bar_feed
  QUALIFY time_period_start IS NULL OR asset_pair IS NULL
     OR fetched_at = min(fetched_at) OVER (PARTITION BY asset_pair, time_period_start)
),
staged AS (SELECT CAST(time_period_end AT TIME ZONE 'UTC' AS DATE) AS date, * FROM raw),
nn AS (SELECT count(*) - count(date) AS nd, count(*) - count(price_close) AS nc FROM staged),
dup AS (
  SELECT count(*) AS d FROM (
    SELECT asset_pair, date FROM staged WHERE asset_pair IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1)
),
checks AS (
  SELECT m.model, 'date' AS column_name, 'not_null' AS check_name, nn.nd AS failures
  FROM (VALUES ('moving_avg'), ('volatility'), ('rsi'), ('volume_trend')) m(model), nn
  UNION ALL SELECT 'moving_avg', 'price_close', 'not_null', nc FROM nn
  UNION ALL
  SELECT m.model, 'date', 'unique', dup.d
  FROM (VALUES ('moving_avg'), ('volatility'), ('rsi'), ('volume_trend')) m(model), dup
)
SELECT model, column_name, check_name, failures, failures = 0 AS passed FROM checks"""
