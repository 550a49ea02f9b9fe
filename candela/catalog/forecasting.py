"""Forecast queries: fit, skipped series, metrics, predictions, actuals plus forecast, backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.operators import forecast as fc
from candela.operators.deliveries import first_delivery_bars
from candela.operators.staging import training_series
from candela.plans.forecasting import refresh_forecast
from candela.session import work_dir
from candela.sources.storage import VersionedTable
from candela.sources.tables import load

HORIZON = 7
LEVEL = 0.95
BACKTEST_ORIGINS = ["2024-01-01 00:00:00", "2024-02-01 00:00:00", "2024-03-01 00:00:00"]


def _training(spark: SparkSession, root: str) -> DataFrame:
    return training_series(first_delivery_bars(load(spark, root, "daily_bar_feed")))


def forecast_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per-series model parameters, written as a table that replaces the previous model."""
    table = VersionedTable(spark, work_dir(spark, "forecast_model"))
    table.replace(fc.fit(fc.observations(_training(spark, root))))
    return table.read()


def forecast_skipped(spark: SparkSession, root: str) -> DataFrame:
    """Series that cannot be fitted, with the reason."""
    return fc.skipped(_training(spark, root))


def forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out evaluation of the last seven observations per series."""
    return fc.evaluate(fc.observations(_training(spark, root)), HORIZON, LEVEL)


def forecast_predict(spark: SparkSession, root: str) -> DataFrame:
    """Seven daily steps per fitted series with 95% intervals, stored and read back."""
    preds = fc.predict(fc.fit(fc.observations(_training(spark, root))), HORIZON, LEVEL)
    table = VersionedTable(spark, work_dir(spark, "forecast_predictions"))
    table.replace(preds.withColumn("asset_pair", fc.clean_label("asset_pair")))
    return table.read()


def actual_vs_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily actuals stacked with the seven-step forecasts."""
    training = _training(spark, root)
    preds = fc.predict(fc.fit(fc.observations(training)), HORIZON, LEVEL)
    table = VersionedTable(spark, work_dir(spark, "actual_vs_forecast"))
    table.replace(fc.with_actuals(training, preds))
    return table.read()


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Rolling-origin backtest at three past origins, scored on the next seven days."""
    return fc.backtest(fc.observations(_training(spark, root)), BACKTEST_ORIGINS, HORIZON, LEVEL)


def forecast_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The forecast job: fit, evaluate, predict, store, and write the final table."""
    result = refresh_forecast(spark, load(spark, root, "daily_bar_feed"), work_dir(spark, "forecast"))
    return result.final


_OBS = """
first_daily AS (
  SELECT * FROM (
    SELECT DISTINCT * FROM daily_bar_feed
    WHERE asset_pair IS NOT NULL AND time_period_start IS NOT NULL
  ) QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY asset_pair, time_period_start)
),
obs AS (
  SELECT asset_pair, time_period_start AS ts, epoch_us(time_period_start) / 86400000000.0 AS t, price_open AS y
  FROM first_daily WHERE price_open IS NOT NULL
),
steps AS (
  SELECT *, t - lag(t) OVER (PARTITION BY asset_pair ORDER BY ts) AS dt,
    y - lag(y) OVER (PARTITION BY asset_pair ORDER BY ts) AS dy,
    first(t) OVER (PARTITION BY asset_pair ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS t0,
    last(t) OVER (PARTITION BY asset_pair ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS t1,
    first(y) OVER (PARTITION BY asset_pair ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS y0,
    last(y) OVER (PARTITION BY asset_pair ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS y1
  FROM obs
),
agg AS (
  SELECT asset_pair, count(*) AS n_obs, min(ts) AS first_ts, max(ts) AS last_ts, arg_max(y, ts) AS last_value,
    any_value(t1 - t0) AS span_days, any_value((y1 - y0) / nullif(t1 - t0, 0)) AS drift,
    sum(CASE WHEN dt > 0 THEN pow(dy - ((y1 - y0) / nullif(t1 - t0, 0)) * dt, 2) / dt END) AS s,
    bool_and(isfinite(y)) AS fin, bool_or(coalesce(dt = 0, false)) AS dup
  FROM steps GROUP BY asset_pair
)"""

FORECAST_FIT_SQL = f"""
WITH {_OBS}
SELECT asset_pair, n_obs, first_ts, last_ts, last_value, span_days, drift, sqrt(s / (n_obs - 2)) AS sigma
FROM agg WHERE fin AND NOT dup AND n_obs >= 3"""

FORECAST_PREDICT_SQL = f"""
WITH {_OBS},
m AS (SELECT *, sqrt(s / (n_obs - 2)) AS sigma FROM agg WHERE fin AND NOT dup AND n_obs >= 3)
SELECT replace(asset_pair, '"', '') AS asset_pair, last_ts + h * INTERVAL 1 day AS ts,
  last_value + h * drift AS forecast,
  last_value + h * drift - 1.959963984540054 * sigma * sqrt(h * (1 + h / span_days)) AS lower_bound,
  last_value + h * drift + 1.959963984540054 * sigma * sqrt(h * (1 + h / span_days)) AS upper_bound
FROM m, range(1, 8) r(h)"""

FORECAST_SKIPPED_SQL = f"""
WITH {_OBS},
series AS (SELECT DISTINCT asset_pair FROM first_daily)
SELECT s.asset_pair,
  CASE WHEN a.asset_pair IS NULL THEN 'too_few' WHEN NOT a.fin THEN 'non_finite' WHEN a.dup THEN 'duplicate_ts' ELSE 'too_few' END AS reason,
  coalesce(a.n_obs, 0) AS n_obs
FROM series s LEFT JOIN agg a USING (asset_pair)
WHERE a.asset_pair IS NULL OR NOT a.fin OR a.dup OR a.n_obs < 3"""
