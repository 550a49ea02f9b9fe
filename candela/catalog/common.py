"""Bar sets that many queries start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.operators.deliveries import first_delivery_bars, latest_delivery_bars
from candela.operators.staging import staged_series
from candela.sources.tables import load


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stored daily bars (first delivery wins) with ``date`` from the period end."""
    return staged_series(first_delivery_bars(load(spark, root, "daily_bar_feed")))


def hourly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Current hourly bars (newest delivery wins)."""
    return latest_delivery_bars(load(spark, root, "hourly_bar_feed"))


# DuckDB text of the same bar sets, for the SQL that states what the queries return.
DAILY_BARS_CTE = """
first_daily AS (
  SELECT * FROM (
    SELECT DISTINCT * FROM daily_bar_feed
    WHERE asset_pair IS NOT NULL AND time_period_start IS NOT NULL
  ) QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY asset_pair, time_period_start)
),
bars AS (
  SELECT CAST(time_period_end AT TIME ZONE 'UTC' AS DATE) AS date, *
  FROM first_daily WHERE time_period_end IS NOT NULL
)"""

HOURLY_BARS_CTE = """
hourly AS (
  SELECT * FROM (
    SELECT DISTINCT * FROM hourly_bar_feed
    WHERE asset_pair IS NOT NULL AND time_period_start IS NOT NULL
  ) QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY asset_pair, time_period_start)
)"""
