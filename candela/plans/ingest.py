"""Ingest jobs: land bar deliveries into the raw daily and hourly tables.

* Daily: insert-only. Only new rows are computed and appended, so a run
  writes the size of its batch, never the size of the table.
* Hourly: the newest delivery of a bar replaces older ones. The next state
  is computed in one pass and written as a new table state, which readers
  see at once or not at all (one atomic step per applied batch).
* Hourly, changes only: the same final table, kept as a log to which a run adds
  just the bars that differ; other days' files are never written again.
* Hourly with purge: the project's own hourly run, which first drops bars of
  the last two hours and then replaces redelivered bars.

A batch may hold many deliveries; they are applied in ``fetched_at`` order in
a single Spark job (see ``candela.operators.merge``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import merge as mg
from candela.operators.changes import bar_changes, changed_rows
from candela.operators.staging import conform, normalize_period_start
from candela.schema import BAR_COLUMNS, BAR_SCHEMA, FEED_SCHEMA
from candela.sources.bar_log import LOG_SCHEMA, BarLog
from candela.sources.storage import VersionedTable, append_rows, ensure_table, path_exists


def _deliveries(batch: DataFrame) -> DataFrame:
    return conform(batch, FEED_SCHEMA)


def ingest_daily(spark: SparkSession, batch: DataFrame, table_path: str) -> int:
    """Merge deliveries insert-only into the raw daily table at ``table_path``; returns rows added.

    Starts are floored to the UTC day; the key is ``(time_period_start,
    asset_pair)`` compared with ``=``, so NULL starts are always inserted.
    """
    ensure_table(spark, table_path, BAR_SCHEMA)
    deliveries = normalize_period_start(_deliveries(batch))
    target = spark.read.schema(BAR_SCHEMA).parquet(table_path)
    if path_exists(spark, f"{table_path}/_SUCCESS"):
        target = mg.restrict_to_batch_range(target, deliveries)
    added = mg.insert_only_additions(target, deliveries).select(*BAR_COLUMNS).persist()
    n = added.count()
    if n:
        append_rows(added, table_path)
    added.unpersist()
    return n


def ingest_hourly(spark: SparkSession, batch: DataFrame, table_root: str) -> int:
    """Upsert deliveries into the raw hourly table; the newest delivery of each bar wins. Returns the state number."""
    table = VersionedTable(spark, table_root, BAR_SCHEMA).ensure()
    deliveries = _deliveries(batch)
    nxt = mg.apply_replace_by_key(table.read(), deliveries)
    return table.replace(nxt)


def ingest_hourly_changes(spark: SparkSession, batch: DataFrame, table_root: str) -> DataFrame:
    """Upsert deliveries into the raw hourly table at ``table_root``, writing only the bars that change.

    ``batch`` has the delivery columns and ``run``, a number that grows from run to
    run; a backlog of runs is applied in one pass with the result of one by one.
    Only the stored days that the batch delivers are read, and no stored file is
    written again. Rows without a key are added as they are. Returns the changes, as
    ``candela.operators.changes.bar_changes`` gives them.
    """
    log = BarLog(spark, table_root)
    days = [row[0] for row in batch.select(F.to_date("time_period_start")).distinct().collect()]  # bounded by the days of the history
    changes = bar_changes(log.read(days), batch).persist()
    keyless = batch.where(F.col("time_period_start").isNull() | F.col("asset_pair").isNull())
    log.add(changed_rows(changes).unionByName(keyless.select(*LOG_SCHEMA.fieldNames())))
    return changes


def hourly_runs(feed: DataFrame, first_end: str) -> DataFrame:
    """``feed`` with ``run``, the end of the hour in which a row was fetched, in seconds; all before ``first_end`` are one run."""
    hour = F.unix_timestamp(F.date_trunc("hour", "fetched_at")) + 3600
    first = F.lit(first_end).cast("timestamp")
    return feed.withColumn("run", F.when(F.col("fetched_at") < first, F.unix_timestamp(first)).otherwise(hour))


def changed_days(changes: DataFrame) -> DataFrame:
    """Per run, series and day, the number of new and of revised bars."""
    counts = changes.where("is_new OR revised").groupBy("run", "asset_pair", F.to_date("time_period_start").alias("bar_day"))
    return counts.agg(F.count_if("is_new").alias("n_new"), F.count_if("revised").alias("n_revised")).select(
        F.timestamp_seconds("run").alias("run_end"), "asset_pair", "bar_day", "n_new", "n_revised"
    )


def ingest_hourly_with_purge(spark: SparkSession, batch: DataFrame, table_root: str, hours: int = 2) -> int:
    """Apply hourly runs (one per series and ``fetched_at``): purge recent bars, then replace by key."""
    table = VersionedTable(spark, table_root, BAR_SCHEMA).ensure()
    nxt = mg.apply_runs_with_purge(table.read(), _deliveries(batch), hours)
    return table.replace(nxt)


def merged_daily_raw(feed: DataFrame) -> DataFrame:
    """The raw daily table that insert-only ingestion of every delivery of ``feed`` produces (without flooring)."""
    empty = feed.sparkSession.createDataFrame([], BAR_SCHEMA)
    return mg.apply_insert_only(empty, conform(feed, FEED_SCHEMA)).select(*BAR_COLUMNS)


def feed_between(feed: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Delivery rows with ``start <= fetched_at < end`` (UTC text bounds; None is open)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("fetched_at") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("fetched_at") < F.lit(end).cast("timestamp"))
    return feed.filter(cond)
