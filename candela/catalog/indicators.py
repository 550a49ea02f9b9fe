"""Indicator queries over stored daily bars (and one over hourly bars)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.catalog.common import DAILY_BARS_CTE, HOURLY_BARS_CTE, daily_bars, hourly_bars
from candela.operators import indicators as ind
from candela.operators.correlation import return_correlation as correlations


def moving_avg(spark: SparkSession, root: str) -> DataFrame:
    """Seven- and thirty-bar moving averages of the daily close, per series."""
    return ind.moving_avg(daily_bars(spark, root)).select("asset_pair", "date", "price_close", "ma_7_day", "ma_30_day")


def volatility(spark: SparkSession, root: str) -> DataFrame:
    """Sample standard deviation of the daily close over 7 and 30 bars, per series."""
    return ind.volatility(daily_bars(spark, root)).select(
        "asset_pair", "date", "price_close", "volatility_7_day", "volatility_30_day"
    )


def prev_close(spark: SparkSession, root: str) -> DataFrame:
    """The previous bar's close for every daily bar."""
    return ind.prev_close(daily_bars(spark, root)).select("asset_pair", "date", "price_close", "prev_close")


def gains_losses(spark: SparkSession, root: str) -> DataFrame:
    """Each daily change of the close split into a gain and a loss."""
    return ind.gains_losses(daily_bars(spark, root)).select("asset_pair", "date", "gain", "loss")


def rsi(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen-bar RSI of the daily close with plain means."""
    return ind.rsi(daily_bars(spark, root)).select("asset_pair", "date", "avg_gain", "avg_loss", "rsi_14_day")


def volume_trend(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-volume ratio per daily bar."""
    return ind.volume_trend(daily_bars(spark, root)).select(
        "asset_pair", "date", "price_close", "volume_traded", "price_volume_ratio"
    )


def price_change(spark: SparkSession, root: str) -> DataFrame:
    """Absolute and percent change of each daily close from the previous bar."""
    return ind.price_change(daily_bars(spark, root)).select(
        "asset_pair", "date", "price_close", "prev_close", "change", "change_pct"
    )


def return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of the daily percent changes of every two series."""
    return correlations(ind.price_change(daily_bars(spark, root)))


def volume_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars whose volume is over twice the mean of the previous 30 bars."""
    return ind.volume_spikes(daily_bars(spark, root)).select(
        "asset_pair", "date", "volume_traded", "avg_volume_30", "is_spike"
    )


def hourly_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The four indicators on current hourly bars, ordered by period start."""
    bars = hourly_bars(spark, root)
    out = ind.moving_avg(bars, order="time_period_start", names=["ma_7", "ma_30"])
    out = ind.volatility(out, order="time_period_start", names=["vol_7", "vol_30"])
    out = ind.rsi(out, order="time_period_start", name="rsi_14")
    out = ind.volume_trend(out)
    return out.select(
        "asset_pair", "time_period_start", "price_close", "ma_7", "ma_30", "vol_7", "vol_30", "rsi_14", "price_volume_ratio"
    )


def all_daily_indicators(bars: DataFrame) -> DataFrame:
    """The four indicator tables side by side, one row per bar (one ordering, one pass)."""
    return ind.all_indicators(bars).select(
        "asset_pair",
        "date",
        "price_close",
        "ma_7_day",
        "ma_30_day",
        "volatility_7_day",
        "volatility_30_day",
        "avg_gain",
        "avg_loss",
        "rsi_14_day",
        "volume_traded",
        "price_volume_ratio",
    )


_W = "PARTITION BY asset_pair ORDER BY date, time_period_start"

MOVING_AVG_SQL = f"""
WITH {DAILY_BARS_CTE}
SELECT asset_pair, date, price_close,
  avg(price_close) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma_7_day,
  avg(price_close) OVER ({_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma_30_day
FROM bars"""

VOLATILITY_SQL = f"""
WITH {DAILY_BARS_CTE}
SELECT asset_pair, date, price_close,
  stddev_samp(price_close) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS volatility_7_day,
  stddev_samp(price_close) OVER ({_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS volatility_30_day
FROM bars"""

PREV_CLOSE_SQL = f"""
WITH {DAILY_BARS_CTE}
SELECT asset_pair, date, price_close, lag(price_close) OVER ({_W}) AS prev_close FROM bars"""

_CHANGES_SQL = f"""
changes AS (
  SELECT *, price_close - lag(price_close) OVER ({_W}) AS change FROM bars
),
gl AS (
  SELECT *, CASE WHEN change > 0 THEN change ELSE 0.0 END AS gain,
            CASE WHEN change < 0 THEN -change ELSE 0.0 END AS loss
  FROM changes
)"""

GAINS_LOSSES_SQL = f"""
WITH {DAILY_BARS_CTE}, {_CHANGES_SQL}
SELECT asset_pair, date, gain, loss FROM gl"""

RSI_SQL = f"""
WITH {DAILY_BARS_CTE}, {_CHANGES_SQL},
avgs AS (
  SELECT asset_pair, date,
    avg(gain) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_gain,
    avg(loss) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_loss
  FROM gl
)
SELECT asset_pair, date, avg_gain, avg_loss,
  CASE WHEN avg_loss = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + avg_gain / avg_loss) END AS rsi_14_day
FROM avgs"""

VOLUME_TREND_SQL = f"""
WITH {DAILY_BARS_CTE}
SELECT asset_pair, date, price_close, volume_traded,
  price_close / nullif(volume_traded, 0) AS price_volume_ratio
FROM bars"""

PRICE_CHANGE_SQL = f"""
WITH {DAILY_BARS_CTE},
p AS (SELECT *, lag(price_close) OVER ({_W}) AS prev_close FROM bars)
SELECT asset_pair, date, price_close, prev_close, price_close - prev_close AS change,
  CASE WHEN prev_close <> 0 THEN 100.0 * (price_close - prev_close) / prev_close END AS change_pct
FROM p"""

VOLUME_SPIKES_SQL = f"""
WITH {DAILY_BARS_CTE},
v AS (
  SELECT *, avg(volume_traded) OVER ({_W} ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS avg_volume_30 FROM bars
)
SELECT asset_pair, date, volume_traded, avg_volume_30,
  coalesce(volume_traded > 2 * avg_volume_30, false) AS is_spike
FROM v"""

_HW = "PARTITION BY asset_pair ORDER BY time_period_start"

HOURLY_INDICATORS_SQL = f"""
WITH {HOURLY_BARS_CTE},
ch AS (SELECT *, price_close - lag(price_close) OVER ({_HW}) AS change FROM hourly),
gl AS (
  SELECT *, CASE WHEN change > 0 THEN change ELSE 0.0 END AS gain,
            CASE WHEN change < 0 THEN -change ELSE 0.0 END AS loss FROM ch
),
w AS (
  SELECT asset_pair, time_period_start, price_close, volume_traded,
    avg(price_close) OVER ({_HW} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma_7,
    avg(price_close) OVER ({_HW} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma_30,
    stddev_samp(price_close) OVER ({_HW} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS vol_7,
    stddev_samp(price_close) OVER ({_HW} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS vol_30,
    avg(gain) OVER ({_HW} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS g,
    avg(loss) OVER ({_HW} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS l
  FROM gl
)
SELECT asset_pair, time_period_start, price_close, ma_7, ma_30, vol_7, vol_30,
  CASE WHEN l = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + g / l) END AS rsi_14,
  price_close / nullif(volume_traded, 0) AS price_volume_ratio
FROM w"""

RETURN_CORRELATION_SQL = f"""
WITH changes AS (SELECT asset_pair, date, max(change_pct) AS c FROM ({PRICE_CHANGE_SQL}) WHERE change_pct IS NOT NULL GROUP BY ALL)
SELECT a.asset_pair AS asset_a, b.asset_pair AS asset_b, count(*) AS n_days,
  CASE WHEN min(a.c) < max(a.c) AND min(b.c) < max(b.c) THEN corr(a.c, b.c) END AS correlation
FROM changes a JOIN changes b ON a.date = b.date AND a.asset_pair < b.asset_pair
GROUP BY a.asset_pair, b.asset_pair HAVING count(*) > 1"""
