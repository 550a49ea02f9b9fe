"""The daily analytics job: indicators, tests, gated snapshots, then the forecast regardless."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators.merge import insert_only_additions
from candela.operators.staging import normalize_period_start
from candela.plans import analytics as an
from candela.plans.forecasting import ForecastResult, forecast_bars, refresh_forecast
from candela.plans.ingest import merged_daily_raw
from candela.plans.landing import land_payloads, read_landed
from candela.schema import BAR_COLUMNS, BAR_SCHEMA
from candela.sources.storage import append_rows, ensure_table


class DailyResult:
    def __init__(self, report: DataFrame, gate: an.GateResult, forecast: ForecastResult):
        self.report = report
        self.gate = gate
        self.forecast = forecast


def run_daily_analytics(spark: SparkSession, daily_feed: DataFrame, root: str, as_of=None) -> DailyResult:
    """(1) rebuild the indicator tables from the raw daily table, (2) run the nine checks,
    (3) snapshot only if all pass, (4) refit and rewrite the forecast whatever the checks say.

    A failing check never stops steps 1 and 4; it only skips step 3.
    """
    raw = merged_daily_raw(daily_feed)
    tables = an.write_indicator_tables(spark, an.stage_all_rows(raw), f"{root}/tables")
    gate = an.gated_snapshots(
        spark, tables, f"{root}/report", f"{root}/snapshots", as_of if as_of is not None else F.current_timestamp()
    )
    forecast = refresh_forecast(spark, daily_feed, f"{root}/forecast")
    return DailyResult(gate.report, gate, forecast)


def land_history(spark: SparkSession, payloads: DataFrame, root: str) -> DataFrame:
    """Land history responses and merge their bars into the raw daily table under ``root``; returns that table.

    Responses count in the order of their request. A bar is inserted unless an
    earlier response, of this run or one before, brought its start.
    """
    history = payloads.filter(F.col("endpoint") == "history")
    land_payloads(spark, history, f"{root}/landed", f"{root}/quarantine")
    order = history.select("payload_id", F.struct("requested_at", "payload_id").alias("request"))
    bars = normalize_period_start(read_landed(spark, f"{root}/landed")).join(order, "payload_id")
    ensure_table(spark, f"{root}/raw_daily", BAR_SCHEMA)
    raw = spark.read.schema(BAR_SCHEMA).parquet(f"{root}/raw_daily")
    append_rows(insert_only_additions(raw, bars, stamp="request").select(*BAR_COLUMNS), f"{root}/raw_daily")
    return spark.read.schema(BAR_SCHEMA).parquet(f"{root}/raw_daily")


def run_from_responses(spark: SparkSession, payloads: DataFrame, root: str, as_of=None) -> dict[str, DataFrame]:
    """The whole daily run, from API responses to indicators, checks, gated snapshots and forecast.

    Returns the indicator tables by name. Every step writes its tables under
    ``root``; run it again with new responses to bring them up to date.
    """
    raw = land_history(spark, payloads, root)
    tables = an.write_indicator_tables(spark, an.stage_all_rows(raw).filter(F.col("date").isNotNull()), f"{root}/tables")
    an.gated_snapshots(spark, tables, f"{root}/report", f"{root}/snapshots", as_of if as_of is not None else F.current_timestamp())
    forecast_bars(spark, raw.dropDuplicates(), f"{root}/forecast")
    return tables
