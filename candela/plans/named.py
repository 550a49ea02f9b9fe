"""Raw, indicator and forecast tables that are kept up to date under fixed names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators.deliveries import first_delivery_bars
from candela.operators.staging import staged_series
from candela.plans import analytics as an
from candela.plans.forecasting import forecast_bars
from candela.plans.ingest import feed_between, ingest_daily, ingest_hourly
from candela.sources.storage import VersionedTable, name_table

NAMES = ["historical_data", "real_time_data", *an.INDICATOR_TABLES, "forecast_table", "forecast_final_table"]


def refresh_named_tables(spark: SparkSession, daily_feed: DataFrame, hourly_feed: DataFrame, root: str, start: str | None = None, end: str | None = None) -> None:
    """Land the deliveries fetched from ``start`` to before ``end``, rebuild what depends on them and move the names on.

    Indicators and forecast are computed from all daily deliveries before
    ``end``. The tables lie under ``root``; each of ``NAMES`` is then read with
    ``spark.table``.
    """
    ingest_daily(spark, feed_between(daily_feed, start, end), f"{root}/historical_data")
    ingest_hourly(spark, feed_between(hourly_feed, start, end), f"{root}/real_time_data")
    bars = first_delivery_bars(feed_between(daily_feed, end=end))
    an.write_indicator_tables(spark, staged_series(bars), f"{root}/indicators")
    forecast_bars(spark, bars, f"{root}/forecast")
    name_table(spark, "historical_data", f"{root}/historical_data")
    stored = {
        "real_time_data": "real_time_data",
        "forecast_table": "forecast/predictions",
        "forecast_final_table": "forecast/final",
        **{name: f"indicators/{name}" for name in an.INDICATOR_TABLES},
    }
    for name, folder in stored.items():
        table = VersionedTable(spark, f"{root}/{folder}")
        name_table(spark, name, table.version_path(table.current_version()))


def table_summary(spark: SparkSession, names: list[str] = NAMES) -> DataFrame:
    """``table_name, n_rows, n_series, last_day`` of each named table."""
    out = None
    for name in names:
        table = spark.table(name)
        day = next(c for c in ("date", "ts", "time_period_start") if c in table.columns)
        part = table.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("asset_pair").alias("n_series"), F.max(F.to_date(day)).alias("last_day"),
        )
        out = part if out is None else out.unionByName(part)
    return out
