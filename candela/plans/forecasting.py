"""The forecast job: training view, model, metrics, predictions and the final table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from candela.operators import forecast as fc
from candela.operators.deliveries import first_delivery_bars
from candela.operators.staging import training_series
from candela.sources.storage import VersionedTable


@dataclass
class ForecastResult:
    model: DataFrame
    metrics: DataFrame
    predictions: DataFrame
    final: DataFrame


def refresh_forecast(
    spark: SparkSession, daily_feed: DataFrame, root: str, horizon: int = 7, level: float = 0.95, view: str = "training_series"
) -> ForecastResult:
    """``forecast_bars`` for the first delivery of each bar in ``daily_feed``."""
    return forecast_bars(spark, first_delivery_bars(daily_feed), root, horizon, level, view)


def forecast_bars(
    spark: SparkSession, bars: DataFrame, root: str, horizon: int = 7, level: float = 0.95, view: str = "training_series"
) -> ForecastResult:
    """Refit every series, score it, predict ``horizon`` days and replace the stored tables.

    The training input is registered as a temporary view; the model,
    metrics, predictions and final (actuals plus forecast) tables each replace
    their previous state atomically under ``root``.
    """
    training = training_series(bars)
    training.createOrReplaceTempView(view)
    obs = fc.observations(spark.table(view))
    model_t = VersionedTable(spark, f"{root}/model")
    model_t.replace(fc.fit(obs))
    model = model_t.read()
    metrics_t = VersionedTable(spark, f"{root}/metrics")
    metrics_t.replace(fc.evaluate(obs, horizon, level))
    pred_t = VersionedTable(spark, f"{root}/predictions")
    pred_t.replace(fc.predict(model, horizon, level).withColumn("asset_pair", fc.clean_label("asset_pair")))
    predictions = pred_t.read()
    final_t = VersionedTable(spark, f"{root}/final")
    final_t.replace(fc.with_actuals(spark.table(view), predictions))
    return ForecastResult(model, metrics_t.read(), predictions, final_t.read())
