"""The transformation run: indicator tables, data tests, gated snapshots and incremental updates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions import buckets_of, utc_date
from candela.operators import indicators as ind
from candela.operators import quality as qa
from candela.operators import snapshot as snap
from candela.operators.deliveries import first_delivery_bars
from candela.operators.staging import staged_series
from candela.plans.history import RunLog
from candela.schema import BAR_COLUMNS, BAR_SCHEMA
from candela.sources.series_log import SeriesLog
from candela.sources.storage import VersionedTable

# Columns of each indicator table, keyed by series and date.
INDICATOR_TABLES = {
    "moving_avg": ["asset_pair", "date", "price_close", "ma_7_day", "ma_30_day"],
    "volatility": ["asset_pair", "date", "price_close", "volatility_7_day", "volatility_30_day"],
    "rsi": ["asset_pair", "date", "avg_gain", "avg_loss", "rsi_14_day"],
    "volume_trend": ["asset_pair", "date", "price_close", "volume_traded", "price_volume_ratio"],
}
WIDE_COLUMNS = [
    "asset_pair", "date", "price_close", "ma_7_day", "ma_30_day", "volatility_7_day", "volatility_30_day",
    "avg_gain", "avg_loss", "rsi_14_day", "volume_traded", "price_volume_ratio",
]


def indicator_frame(staged: DataFrame) -> DataFrame:
    """All four indicators in one pass over one per-series ordering (kept with the bar start)."""
    return ind.all_indicators(staged).select(*WIDE_COLUMNS, "time_period_start")


def stage_all_rows(raw: DataFrame) -> DataFrame:
    """Stage every raw row (NULL dates kept), as the indicator models read the raw table."""
    return raw.select(utc_date("time_period_end").alias("date"), *raw.columns)


def write_indicator_tables(spark: SparkSession, staged: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write the wide indicator frame once, then the four tables as projections of it.

    One window pass feeds all four tables; each table replaces its previous state.
    """
    wide = VersionedTable(spark, f"{root}/indicators")
    wide.replace(indicator_frame(staged))
    w = wide.read()
    out = {}
    for name, cols in INDICATOR_TABLES.items():
        t = VersionedTable(spark, f"{root}/{name}")
        t.replace(w.select(*cols))
        out[name] = t.read()
    out["indicators"] = w
    return out


def refresh_indicators(spark: SparkSession, daily_feed: DataFrame, root: str) -> DataFrame:
    """Rebuild the four indicator tables from stored daily bars; returns them side by side."""
    staged = staged_series(first_delivery_bars(daily_feed))
    tables = write_indicator_tables(spark, staged, root)
    return tables["indicators"].select(*WIDE_COLUMNS)


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    return qa.indicator_report({k: tables[k] for k in INDICATOR_TABLES})


INDICATOR_KEY = ["asset_pair", "date"]
SNAPSHOT_NAMES = {f"snapshot_{k}": k for k in INDICATOR_TABLES}


def indicator_snapshot_source(table: DataFrame) -> DataFrame:
    """An indicator table as snapshot source: ``updated_at`` is the date itself at 00:00 UTC."""
    return table.withColumn("updated_at", F.col("date").cast("timestamp"))


def indicator_history(spark: SparkSession, table: DataFrame, root: str) -> RunLog:
    """The snapshots of an indicator table like ``table`` that are stored at ``root``."""
    return RunLog(spark, table, root, INDICATOR_KEY, [c for c in table.columns if c not in INDICATOR_KEY])


def snapshot_indicator(spark: SparkSession, table: DataFrame, root: str, as_of, hard_deletes: bool = True) -> int:
    """Take one snapshot run of an indicator table, writing only the versions that it opens or closes; returns the run's number."""
    log = indicator_history(spark, table, root)
    dated = indicator_snapshot_source(table).where(F.col("updated_at").isNotNull())
    source = snap.one_row_per_key(dated, INDICATOR_KEY).withColumn("_k", F.lit(1))
    run = log.last_run() + 1
    log.add(snap.scd2_changes(log.read(), source, [as_of], INDICATOR_KEY, hard_deletes), run - 1, run)
    return run


@dataclass
class GateResult:
    report: DataFrame
    failed_checks: int
    applied: bool


def gated_snapshots(spark: SparkSession, tables: dict[str, DataFrame], report_root: str, snapshot_root: str, as_of) -> GateResult:
    """Write the quality report, then snapshot the four tables only if all checks pass."""
    rep = VersionedTable(spark, report_root)
    rep.replace(quality_report(tables))
    report = rep.read()
    failed = report.filter(F.col("failures") > 0).count()
    if failed == 0:
        for snap_name, table in SNAPSHOT_NAMES.items():
            snapshot_indicator(spark, tables[table], f"{snapshot_root}/{snap_name}", as_of)
    return GateResult(report, failed, failed == 0)


def stored_bars(deliveries: DataFrame) -> DataFrame:
    """The first delivery of each bar with its date; bars without a date are kept, so a later delivery doesn't count as new."""
    bars = first_delivery_bars(deliveries)
    return bars.select(utc_date("time_period_end").alias("date"), *BAR_COLUMNS)


DATED_BAR_SCHEMA = T.StructType([T.StructField("date", T.DateType()), *BAR_SCHEMA.fields])
INDICATOR_SCHEMA = T.StructType(
    [T.StructField("asset_pair", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in WIDE_COLUMNS[2:]]
    + [T.StructField("time_period_start", T.TimestampType())]
)


def current_indicators(indicators: SeriesLog) -> DataFrame:
    """The indicators of each bar as the newest run that computed them left them."""
    return indicators.latest(["asset_pair", "date", "time_period_start"])


def incremental_update(
    spark: SparkSession, bars_path: str, indicators_root: str, new_deliveries: DataFrame, context: int = 30
) -> DataFrame:
    """Update stored indicators with new deliveries, computing and writing only what they affect.

    New bars are the first deliveries of keys not yet stored. For each series
    that gains a bar, rows from its earliest new date onward are recomputed
    with the ``context`` stored bars before that date (the longest frame is 30
    bars, RSI needs 15). Other series and earlier rows are neither computed nor
    written, and stored bars are read only from the partitions of delivered series.

    The bars are stored last. If the run stops before, the next one finds the
    same new bars and takes the same number.
    """
    bars, indicators = SeriesLog(spark, bars_path, DATED_BAR_SCHEMA), SeriesLog(spark, indicators_root, INDICATOR_SCHEMA)
    run = bars.last_run() + 1
    old_bars = bars.read(buckets_of(new_deliveries)).select(*DATED_BAR_SCHEMA.fieldNames())
    key = ["asset_pair", "time_period_start"]
    new_bars = stored_bars(new_deliveries).join(old_bars.select(*key), key, "left_anti").select(*old_bars.columns).persist()
    first_new = new_bars.groupBy("asset_pair").agg(F.min("date").alias("_d0"))
    affected_old = old_bars.join(first_new, "asset_pair", "inner")
    w = Window.partitionBy("asset_pair").orderBy(F.col("date").desc(), F.col("time_period_start").desc())
    before = affected_old.filter(F.col("date") < F.col("_d0")).withColumn("_back", F.row_number().over(w)).filter(
        F.col("_back") <= context
    )
    after = affected_old.filter(F.col("date") >= F.col("_d0"))
    work = before.select(*old_bars.columns).unionByName(after.select(*old_bars.columns)).unionByName(new_bars.filter(F.col("date").isNotNull()))
    recomputed = indicator_frame(work).join(first_new, "asset_pair").filter(F.col("date") >= F.col("_d0"))
    indicators.add(recomputed, run)
    bars.add(new_bars, run)
    new_bars.unpersist()
    return current_indicators(indicators)


def full_build(spark: SparkSession, deliveries: DataFrame, bars_path: str, indicators_root: str) -> DataFrame:
    """First run of the incremental indicator table: store bars and their indicators."""
    return incremental_update(spark, bars_path, indicators_root, deliveries)
