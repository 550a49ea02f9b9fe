"""Per-series forecasts: a random walk with drift that allows gaps.

The model of a series with observations ``y`` at times ``t`` (in days) is

* ``drift = (y_last - y_first) / span`` with ``span = t_last - t_first``;
* ``sigma^2 = sum((dy - drift * dt)^2 / dt) / (n - 2)`` over consecutive
  observations, the sample variance of the daily differences when there are
  no gaps;
* ``forecast(h) = y_last + h * drift``, ``h`` days after the last observation,
  with bounds ``forecast -/+ z * sigma * sqrt(h * (1 + h / span))``.

Fitting is one window pass and one aggregate per series, so the parameter
table comes out of the same shuffle by series as the input, and prediction is
an ``explode`` of the horizon over that small table. A series that cannot be
fitted (a non-finite value, a repeated time, fewer than three observations)
is skipped with its reason; the others are fitted regardless.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_US = 86_400 * 1_000_000
MODEL_COLUMNS = ["n_obs", "first_ts", "last_ts", "last_value", "span_days", "drift", "sigma"]


def z_value(level: float = 0.95) -> float:
    """Two-sided normal quantile for a prediction interval of ``level`` (1.959964 at 95%)."""
    return NormalDist().inv_cdf(0.5 + level / 2.0)


def _t_days(ts: str):
    return F.unix_micros(F.col(ts)) / F.lit(float(DAY_US))


def observations(training: DataFrame, target: str = "price_open", ts: str = "time_period_start") -> DataFrame:
    """Rows with a non-NULL target, as ``y`` and ``ts``."""
    return training.filter(F.col(target).isNotNull()).select(
        *[c for c in training.columns if c not in (target, ts)], F.col(ts).alias("ts"), F.col(target).alias("y")
    )


def _finite(y):
    return ~(F.isnan(y) | (y == float("inf")) | (y == float("-inf")))


def fit_all(obs: DataFrame, series: list[str] = ["asset_pair"]) -> DataFrame:
    """Parameters and fit status of every series that has observations.

    Columns: the series keys, ``reason`` (NULL when fitted) and the model columns.
    """
    w = Window.partitionBy(*series).orderBy("ts")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    t = _t_days("ts")
    steps = (
        obs.withColumn("_t", t)
        .withColumn("_dt", F.col("_t") - F.lag("_t").over(w))
        .withColumn("_dy", F.col("y") - F.lag("y").over(w))
        .withColumn("_t0", F.first("_t").over(whole))
        .withColumn("_t1", F.last("_t").over(whole))
        .withColumn("_y0", F.first("y").over(whole))
        .withColumn("_y1", F.last("y").over(whole))
    )
    span = F.col("_t1") - F.col("_t0")
    drift = F.when(span > 0, (F.col("_y1") - F.col("_y0")) / span)
    term = F.when(F.col("_dt") > 0, F.pow(F.col("_dy") - drift * F.col("_dt"), 2) / F.col("_dt"))
    agg = steps.groupBy(*series).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max_by("y", "ts").alias("last_value"),
        F.first(span).alias("span_days"),
        F.first(drift).alias("drift"),
        F.sum(term).alias("_s"),
        F.bool_and(_finite(F.col("y"))).alias("_finite"),
        F.max(F.coalesce(F.col("_dt") == 0, F.lit(False))).alias("_dup"),
    )
    reason = (
        F.when(~F.col("_finite"), "non_finite").when(F.col("_dup"), "duplicate_ts").when(F.col("n_obs") < 3, "too_few")
    )
    sigma = F.sqrt(F.col("_s") / (F.col("n_obs") - 2))
    return agg.select(
        *series,
        reason.alias("reason"),
        "n_obs",
        "first_ts",
        "last_ts",
        "last_value",
        "span_days",
        "drift",
        F.when(reason.isNull(), sigma).alias("sigma"),
    )


def fit(obs: DataFrame, series: list[str] = ["asset_pair"]) -> DataFrame:
    """The parameter table: one row per fitted series."""
    return fit_all(obs, series).filter(F.col("reason").isNull()).drop("reason")


def skipped(training: DataFrame, target: str = "price_open", series: list[str] = ["asset_pair"]) -> DataFrame:
    """Series that cannot be fitted, with the first reason that applies and their observation count.

    A series whose training rows have no observation at all is ``too_few`` with ``n_obs`` 0.
    """
    status = fit_all(observations(training, target), series).select(*series, "reason", "n_obs")
    out = training.select(*series).distinct().join(status, series, "left")
    reason = F.when(F.col("n_obs").isNull(), F.lit("too_few")).otherwise(F.col("reason"))
    return out.select(
        *series, reason.alias("reason"), F.coalesce(F.col("n_obs"), F.lit(0)).cast("long").alias("n_obs")
    ).filter(F.col("reason").isNotNull())


def bounds(model: DataFrame, h, level: float = 0.95):
    """Forecast and interval columns at horizon ``h`` (days) for a model row."""
    f = F.col("last_value") + h * F.col("drift")
    half = F.lit(z_value(level)) * F.col("sigma") * F.sqrt(h * (1 + h / F.col("span_days")))
    return f, f - half, f + half


def predict(model: DataFrame, horizon: int = 7, level: float = 0.95, series: list[str] = ["asset_pair"]) -> DataFrame:
    """``horizon`` daily steps per fitted series with ``level`` prediction intervals (not clamped at 0)."""
    steps = model.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    f, lo, hi = bounds(steps, F.col("h").cast("double"), level)
    ts = F.col("last_ts") + F.make_interval(days=F.col("h"))
    return steps.select(*series, ts.alias("ts"), f.alias("forecast"), lo.alias("lower_bound"), hi.alias("upper_bound"))


def clean_label(c: str = "asset_pair"):
    """Series label with every double quote removed."""
    return F.replace(F.col(c), F.lit('"'), F.lit(""))


def with_actuals(training: DataFrame, predictions: DataFrame, target: str = "price_open") -> DataFrame:
    """Actual rows (target, three NULLs) stacked with forecast rows (NULL actual), no de-duplication."""
    null = F.lit(None).cast("double")
    actuals = training.select(
        "asset_pair", "time_period_start", F.col(target).alias("actual"),
        null.alias("forecast"), null.alias("lower_bound"), null.alias("upper_bound"),
    )
    forecasts = predictions.select(
        clean_label("asset_pair").alias("asset_pair"), F.col("ts").alias("time_period_start"),
        null.alias("actual"), "forecast", "lower_bound", "upper_bound",
    )
    return actuals.unionByName(forecasts)


def _scores(pairs: DataFrame, series: list[str]) -> DataFrame:
    err = F.col("y") - F.col("f")
    ae = F.abs(err)
    inside = ((F.col("y") >= F.col("lo")) & (F.col("y") <= F.col("hi"))).cast("double")
    denom = F.abs(F.col("y")) + F.abs(F.col("f"))
    return pairs.groupBy(*series).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(ae).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (100.0 * F.avg(F.when(F.col("y") != 0, ae / F.abs(F.col("y"))))).alias("mape"),
        (100.0 * F.avg(F.when(denom > 0, 2.0 * ae / denom))).alias("smape"),
        F.avg(inside).alias("coverage"),
    )


def evaluate(obs: DataFrame, holdout: int = 7, level: float = 0.95, series: list[str] = ["asset_pair"]) -> DataFrame:
    """Hold out each series' last ``holdout`` observations, refit on the rest and score them."""
    w = Window.partitionBy(*series).orderBy(F.col("ts").desc())
    ranked = obs.withColumn("_back", F.row_number().over(w))
    model = fit(ranked.filter(F.col("_back") > holdout).drop("_back"), series)
    held = ranked.filter(F.col("_back") <= holdout).drop("_back")
    j = held.join(model, series, "inner")
    h = (F.unix_micros("ts") - F.unix_micros("last_ts")) / F.lit(float(DAY_US))
    f, lo, hi = bounds(j, h, level)
    pairs = j.select(*series, "y", f.alias("f"), lo.alias("lo"), hi.alias("hi"))
    s = _scores(pairs, series)
    return s.select(*series, F.col("n").alias("n_holdout"), "mae", "rmse", "mape", "smape", "coverage")


def backtest(obs: DataFrame, origins: list, horizon: int = 7, level: float = 0.95) -> DataFrame:
    """Rolling-origin backtest: fit on observations before each origin, score the next ``horizon`` days.

    Each origin filters the same observations, so the origins are a union of
    filters (no cross product) and the fit groups by series and origin.
    """
    parts = None
    for o in origins:
        part = obs.filter(F.col("ts") < F.lit(o)).withColumn("origin", F.lit(o).cast("timestamp"))
        parts = part if parts is None else parts.unionByName(part)
    keys = ["asset_pair", "origin"]
    model = fit(parts, keys)
    preds = predict(model, horizon, level, keys)
    j = preds.join(obs.select("asset_pair", "ts", "y"), ["asset_pair", "ts"], "inner")
    pairs = j.select(*keys, "y", F.col("forecast").alias("f"), F.col("lower_bound").alias("lo"), F.col("upper_bound").alias("hi"))
    s = _scores(pairs, keys)
    return s.select(*keys, F.col("n").alias("n_compared"), "mae", "coverage")
