"""Streaming ingest of bar deliveries: insert-only daily and newest-wins hourly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.operators import merge as mg
from candela.operators.staging import conform, normalize_period_start
from candela.schema import BAR_COLUMNS, BAR_SCHEMA, FEED_SCHEMA
from candela.streaming.common import read_batches, run_file_stream, write_batch

MONTH = "bar_month"
BAR_MONTH = "100 * year(time_period_start) + month(time_period_start)"
MONTHLY_SCHEMA = T.StructType([*BAR_SCHEMA.fields, T.StructField(MONTH, T.IntegerType())])


def insert_only_stream(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Merge landed daily deliveries insert-only into the raw daily table at ``table``.

    Each micro-batch (whole deliveries, in ``fetched_at`` order) adds the first
    delivery of each key that earlier batches do not hold; NULL starts are
    always added and corrections ignored. Late bars are added when first seen.
    The table is partitioned by month, and a batch reads only its own months.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        deliveries = normalize_period_start(conform(batch, FEED_SCHEMA)).withColumn(MONTH, F.expr(BAR_MONTH))
        added = mg.insert_only_additions(stored_months(spark, table, deliveries, batch_id), deliveries)
        write_batch(added.select(*BAR_COLUMNS, MONTH), table, batch_id, (MONTH,))

    run_file_stream(spark, source, FEED_SCHEMA, apply, checkpoint, max_files_per_trigger)


def stored_months(spark: SparkSession, table: str, deliveries: DataFrame, before: int) -> DataFrame:
    """The bars that batches below ``before`` stored for the months of ``deliveries``."""
    months = [row[0] for row in deliveries.select(MONTH).distinct().collect()]  # bounded by the length of the history
    return read_batches(spark, table, MONTHLY_SCHEMA, before).filter(F.col(MONTH).isin(months)).select(*BAR_COLUMNS, MONTH)


def read_insert_only_table(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, MONTHLY_SCHEMA).select(*BAR_COLUMNS)


def upsert_stream(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Land hourly deliveries so that the newest delivery of a bar wins.

    Each micro-batch stores its delivery rows with their ``fetched_at``;
    replacement happens on read (``read_upsert_table``), so a batch writes only
    its own rows however large the table is.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(conform(batch, FEED_SCHEMA), table, batch_id)

    run_file_stream(spark, source, FEED_SCHEMA, apply, checkpoint, max_files_per_trigger)


def current_rows(log: DataFrame) -> DataFrame:
    """Per non-NULL bar key the rows of its newest delivery, plus every NULL-start row."""
    keyed = F.col("asset_pair").isNotNull() & F.col("time_period_start").isNotNull()
    newest = F.max("fetched_at").over(Window.partitionBy("asset_pair", "time_period_start"))
    marked = log.withColumn("_n", F.when(keyed, newest))
    return marked.filter(F.col("_n").isNull() | (F.col("fetched_at") == F.col("_n"))).drop("_n")


def read_upsert_table(spark: SparkSession, table: str) -> DataFrame:
    """The raw hourly table as readers see it: only the newest delivery of each bar."""
    return current_rows(read_batches(spark, table, FEED_SCHEMA)).select(*BAR_COLUMNS)
