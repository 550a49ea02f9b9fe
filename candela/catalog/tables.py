"""Keyed merges and table operations on the raw bar tables.

Batches are cut from the landed feeds by delivery time, so each query merges
a real later delivery batch into the table built from earlier deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import merge as mg
from candela.plans.ingest import feed_between
from candela.plans.named import refresh_named_tables, table_summary
from candela.schema import BAR_COLUMNS, BAR_SCHEMA
from candela.session import work_dir
from candela.sources import csv_bars
from candela.sources.storage import VersionedTable, append_rows, ensure_table
from candela.sources.tables import load

_BARS = ", ".join(BAR_COLUMNS)


def _bars(df: DataFrame) -> DataFrame:
    return df.select(*BAR_COLUMNS)


def merge_insert_only(spark: SparkSession, root: str) -> DataFrame:
    """Daily deliveries of 1 March merged insert-only into the table of earlier deliveries."""
    feed = load(spark, root, "daily_bar_feed")
    target = _bars(feed_between(feed, end="2024-03-01 00:00:00"))
    batch = _bars(feed_between(feed, "2024-03-01 00:00:00", "2024-03-02 00:00:00"))
    return mg.insert_only(target, batch)


def _hourly_target_batch(spark: SparkSession, root: str):
    feed = load(spark, root, "hourly_bar_feed")
    target = _bars(feed_between(feed, end="2024-02-01 00:00:00"))
    batch = _bars(feed_between(feed, "2024-02-01 00:00:00", "2024-02-02 00:00:00"))
    return target, batch


def delete_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Hourly table rows left after deleting the keys of the 1 February deliveries."""
    target, batch = _hourly_target_batch(spark, root)
    return mg.delete_overlap(target, batch)


def replace_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Hourly table after upserting the 1 February deliveries."""
    target, batch = _hourly_target_batch(spark, root)
    return mg.replace_by_key(target, batch)


def purge_recent(spark: SparkSession, root: str) -> DataFrame:
    """Hourly table rows of January with bars of the last two hours before 23:30 on 31 January purged."""
    feed = load(spark, root, "hourly_bar_feed")
    table = _bars(feed_between(feed, end="2024-02-01 00:00:00"))
    return mg.purge_recent(table, "2024-01-31 23:30:00", 2)


def append_bars(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries from 1 March appended to the hourly table of earlier deliveries."""
    feed = load(spark, root, "hourly_bar_feed")
    path = work_dir(spark, "hourly_raw")
    ensure_table(spark, path, BAR_SCHEMA)
    append_rows(_bars(feed_between(feed, end="2024-03-01 00:00:00")), path)
    append_rows(_bars(feed_between(feed, start="2024-03-01 00:00:00")), path)
    return spark.read.schema(BAR_SCHEMA).parquet(path)


def ensure_bar_table(spark: SparkSession, root: str) -> DataFrame:
    """Create the raw table, append the 15 January deliveries, ensure it again; the rows stay."""
    feed = load(spark, root, "daily_bar_feed")
    path = work_dir(spark, "daily_raw")
    ensure_table(spark, path, BAR_SCHEMA)
    append_rows(_bars(feed_between(feed, "2024-01-15 00:00:00", "2024-01-16 00:00:00")), path)
    ensure_table(spark, path, BAR_SCHEMA)
    return spark.read.schema(BAR_SCHEMA).parquet(path)


def materialize_table(spark: SparkSession, root: str) -> DataFrame:
    """Replace a derived table in full: January's projection first, then the whole feed's."""
    feed = load(spark, root, "daily_bar_feed")
    proj = ["asset_pair", "time_period_start", "price_close"]
    table = VersionedTable(spark, work_dir(spark, "derived"))
    table.replace(feed_between(feed, end="2024-02-01 00:00:00").select(*proj))
    table.replace(feed.select(*proj))
    return table.read()


def csv_bar_sink(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bars written as CSV over an earlier batch, then read back by the typed load."""
    path = work_dir(spark, "csv_batch")
    csv_bars.write_csv_bars(_bars(load(spark, root, "daily_bar_feed")), path)
    csv_bars.write_csv_bars(_bars(load(spark, root, "hourly_bar_feed")), path, compression="gzip")
    return csv_bars.read_csv_bars(spark, path)


def csv_bar_load(spark: SparkSession, root: str) -> DataFrame:
    """Status-200 CSV responses landed as gzip files, loaded by position; bad files rejected whole."""
    payloads = load(spark, root, "bar_payloads").filter((F.col("status_code") == 200) & (F.col("body_format") == "csv"))
    path = work_dir(spark, "landed_csv")
    csv_bars.land_bodies(payloads, path)
    rows = csv_bars.load_csv_files_rejecting_bad(spark, path)
    return rows.select(F.col("payload_id").cast("long").alias("payload_id"), *BAR_COLUMNS)


def tables_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Eight stored tables brought up to date twice, before and from 1 March, then summed up by name."""
    daily, hourly = load(spark, root, "daily_bar_feed"), load(spark, root, "hourly_bar_feed")
    path = work_dir(spark, "named_tables")
    refresh_named_tables(spark, daily, hourly, path, end="2024-03-01 00:00:00")
    refresh_named_tables(spark, daily, hourly, path, start="2024-03-01 00:00:00")
    return table_summary(spark)


MERGE_INSERT_ONLY_SQL = f"""
WITH t AS (SELECT {_BARS} FROM daily_bar_feed WHERE fetched_at < TIMESTAMPTZ '2024-03-01 00:00:00+00'),
b AS (SELECT {_BARS} FROM daily_bar_feed
      WHERE fetched_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND fetched_at < TIMESTAMPTZ '2024-03-02 00:00:00+00')
SELECT * FROM t
UNION ALL
SELECT * FROM b WHERE NOT EXISTS (
  SELECT 1 FROM t WHERE t.time_period_start = b.time_period_start AND t.asset_pair = b.asset_pair)"""

_HOURLY_TB = f"""
t AS (SELECT {_BARS} FROM hourly_bar_feed WHERE fetched_at < TIMESTAMPTZ '2024-02-01 00:00:00+00'),
b AS (SELECT {_BARS} FROM hourly_bar_feed
      WHERE fetched_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND fetched_at < TIMESTAMPTZ '2024-02-02 00:00:00+00'),
kept AS (
  SELECT * FROM t WHERE NOT EXISTS (
    SELECT 1 FROM b WHERE b.asset_pair = t.asset_pair AND b.time_period_start = t.time_period_start)
)"""

DELETE_OVERLAP_SQL = f"WITH {_HOURLY_TB} SELECT * FROM kept"

REPLACE_BY_KEY_SQL = f"WITH {_HOURLY_TB} SELECT * FROM kept UNION ALL SELECT * FROM b"

PURGE_RECENT_SQL = f"""
SELECT {_BARS} FROM hourly_bar_feed
WHERE fetched_at < TIMESTAMPTZ '2024-02-01 00:00:00+00'
  AND (time_period_start < TIMESTAMPTZ '2024-01-31 21:30:00+00' OR time_period_start IS NULL)"""

APPEND_BARS_SQL = f"SELECT {_BARS} FROM hourly_bar_feed"

ENSURE_BAR_TABLE_SQL = f"""
SELECT {_BARS} FROM daily_bar_feed
WHERE fetched_at >= TIMESTAMPTZ '2024-01-15 00:00:00+00' AND fetched_at < TIMESTAMPTZ '2024-01-16 00:00:00+00'"""

MATERIALIZE_TABLE_SQL = "SELECT asset_pair, time_period_start, price_close FROM daily_bar_feed"

CSV_BAR_SINK_SQL = f"SELECT {_BARS} FROM hourly_bar_feed"
