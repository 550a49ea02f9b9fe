"""Dashboard queries over stored daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.catalog.common import DAILY_BARS_CTE, daily_bars
from candela.catalog.indicators import MOVING_AVG_SQL, moving_avg
from candela.operators import dashboard as ops

# The dashboard's standard market filter: these exchanges, any coin, the first quarter of 2024.
FILTER_EXCHANGES = ["VELTRA", "OSKARI", "NUMBEX", "TALOCK"]
FILTER_START, FILTER_END = "2024-01-01", "2024-03-31"


def market_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per series: latest close and change, 30-bar high, low and volume, exchange and coin."""
    return ops.market_overview(daily_bars(spark, root))


def top_movers(spark: SparkSession, root: str) -> DataFrame:
    """Per date, the five series with the largest absolute percent change of the close."""
    return ops.top_movers(daily_bars(spark, root), 5)


def filter_market(spark: SparkSession, root: str) -> DataFrame:
    """Moving averages over full history, then filtered to chosen exchanges and dates."""
    return ops.filter_market(moving_avg(spark, root), FILTER_EXCHANGES, None, FILTER_START, FILTER_END)


MARKET_OVERVIEW_SQL = f"""
WITH {DAILY_BARS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY asset_pair ORDER BY date DESC, time_period_start DESC) AS back FROM bars),
a AS (
  SELECT asset_pair,
    max(CASE WHEN back = 1 THEN date END) AS last_date,
    max(CASE WHEN back = 1 THEN price_close END) AS last_close,
    max(CASE WHEN back = 2 THEN price_close END) AS prev_close,
    max(price_high) AS high_30, min(price_low) AS low_30, sum(volume_traded) AS volume_30
  FROM r WHERE back <= 30 GROUP BY asset_pair
)
SELECT asset_pair, split_part(asset_pair, '_', 1) AS exchange_code, nullif(split_part(asset_pair, '_', 3), '') AS coin,
  last_date, last_close, prev_close,
  CASE WHEN prev_close <> 0 THEN 100.0 * (last_close - prev_close) / prev_close END AS change_pct,
  high_30, low_30, volume_30
FROM a"""

TOP_MOVERS_SQL = f"""
WITH {DAILY_BARS_CTE},
p AS (SELECT *, lag(price_close) OVER (PARTITION BY asset_pair ORDER BY date, time_period_start) AS prev FROM bars),
c AS (SELECT date, asset_pair, CASE WHEN prev <> 0 THEN 100.0 * (price_close - prev) / prev END AS change_pct FROM p)
SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY abs(change_pct) DESC, asset_pair) AS INTEGER) AS mover_rank,
  asset_pair, change_pct
FROM c WHERE change_pct IS NOT NULL
QUALIFY mover_rank <= 5"""

FILTER_MARKET_SQL = f"""
SELECT * FROM ({MOVING_AVG_SQL}) m
WHERE split_part(asset_pair, '_', 1) IN ('VELTRA', 'OSKARI', 'NUMBEX', 'TALOCK')
  AND date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'"""
