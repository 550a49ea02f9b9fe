"""A raw bar table that a run changes by writing only the bars that differ.

Each batch is a folder of its own, partitioned by day, with the rows of the bars
that it changed. ``compact`` merges batches into whole days, and writes only the
days that they touch. A reader takes the newest merged state of each day and the
batches after it. Every folder is written by one Spark job and counts only when
that job is done, so readers see a batch wholly or not at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.schema import BAR_SCHEMA
from candela.sources.storage import VersionedTable, list_children

KEY = ["asset_pair", "time_period_start"]
DAY = "bar_day"
LOG_SCHEMA = T.StructType([*BAR_SCHEMA.fields, T.StructField("fetched_at", T.TimestampType()), T.StructField("run", T.LongType())])
_NO_DAY = f"{DAY}=__HIVE_DEFAULT_PARTITION__"


class BarLog:
    """The bar table in the folder ``root``; an absent folder is an empty table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.batches = VersionedTable(spark, f"{root.rstrip('/')}/batches")
        self.days = VersionedTable(spark, f"{root.rstrip('/')}/days")

    def _folders(self, table: VersionedTable, version: int) -> list[str]:
        return [name for name in list_children(self.spark, table.version_path(version)) if name.startswith(f"{DAY}=")]

    def _read(self, table: VersionedTable, paths: list[str]) -> DataFrame:
        schema = T.StructType([*LOG_SCHEMA.fields, T.StructField("v", T.LongType()), T.StructField(DAY, T.DateType())])
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", table.root).parquet(*paths)

    def add(self, rows: DataFrame, batch: int | None = None) -> int:
        """Store ``rows`` (the columns of ``LOG_SCHEMA``) as the next batch; returns its number.

        For every bar in ``rows`` they take the place of all rows stored before.
        Passing ``batch`` writes that batch anew, for a step that is tried again.
        """
        number = batch if batch is not None else (self.batches.current_version() or 0) + 1
        dated = rows.select(*LOG_SCHEMA.fieldNames(), F.to_date("time_period_start").alias(DAY))
        dated.hint("rebalance", DAY).write.mode("overwrite").partitionBy(DAY).parquet(self.batches.version_path(number))
        return number

    def read(self, days: list[dt.date | None] | None = None) -> DataFrame:
        """The current rows, of all days or of ``days`` only (None stands for bars without a start)."""
        folders = None if days is None else {_NO_DAY if day is None else f"{DAY}={day}" for day in days}
        return self._current(folders).drop("v")

    def _current(self, folders: set[str] | None) -> DataFrame:
        merged = {folder: version for version in self.days._versions() for folder in self._folders(self.days, version)}
        since = self.days.current_version() or 0
        recent = [(v, folder) for v in self.batches._versions() if v > since for folder in self._folders(self.batches, v)]
        if folders is not None:
            merged = {folder: version for folder, version in merged.items() if folder in folders}
            recent = [(v, folder) for v, folder in recent if folder in folders]
        stored = self._read(self.days, [f"{self.days.version_path(v)}/{folder}" for folder, v in merged.items()])
        changes = self._read(self.batches, [f"{self.batches.version_path(v)}/{folder}" for v, folder in recent])
        if not recent:
            return stored
        keyed = F.col(KEY[0]).isNotNull() & F.col(KEY[1]).isNotNull()
        newest = F.max(F.struct("v", "run")).over(Window.partitionBy(*KEY))
        latest = changes.withColumn("_newest", newest).where(~keyed | (F.struct("v", "run") == F.col("_newest"))).drop("_newest")
        return stored.join(changes.where(keyed).select(*KEY).distinct(), KEY, "left_anti").select(*stored.columns).unionByName(latest)

    def compact(self) -> list[str]:
        """Merge the batches since the last call into the days that they touch; returns these days' folders.

        All other days stay as they are. Readers get the same rows before and after.
        """
        since = self.days.current_version() or 0
        versions = [v for v in self.batches._versions() if v > since]
        touched = sorted({folder for v in versions for folder in self._folders(self.batches, v)})
        if touched:
            rows = self._current(set(touched)).drop("v")
            rows.hint("rebalance", DAY).write.mode("overwrite").partitionBy(DAY).parquet(self.days.version_path(versions[-1]))
        return touched
