"""A table of many series to which each run adds only the rows that it made.

A run's rows are a folder of their own, partitioned by a hash of the series. A
run therefore never rewrites what is stored, and reading some series opens only
the files of their partitions. A folder counts once its write is done; a run that
is tried again writes the same folder anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions import BUCKET, series_bucket
from candela.sources.storage import VersionedTable


class SeriesLog:
    """The table with the columns of ``schema`` in the folder ``root``; an absent folder is an empty table."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.runs = VersionedTable(spark, root)
        self.schema = schema

    def last_run(self) -> int:
        return self.runs.current_version() or 0

    def add(self, rows: DataFrame, run: int) -> None:
        """Store ``rows`` as those of ``run``."""
        placed = rows.select(*self.schema.fieldNames(), series_bucket().alias(BUCKET))
        placed.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(self.runs.version_path(run))

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The rows of all runs with their run ``v``, of all series or of those in ``buckets``."""
        schema = T.StructType([*self.schema.fields, T.StructField("v", T.LongType()), T.StructField(BUCKET, T.IntegerType())])
        paths = [self.runs.version_path(v) for v in self.runs._versions()]
        if not paths:
            return self.spark.createDataFrame([], schema).drop(BUCKET)
        rows = self.spark.read.schema(schema).option("basePath", self.runs.root).parquet(*paths)
        return (rows if buckets is None else rows.where(F.col(BUCKET).isin(buckets))).drop(BUCKET)

    def latest(self, key: list[str]) -> DataFrame:
        """For each ``key`` the rows of the newest run that has any."""
        newest = F.max("v").over(Window.partitionBy(*key))
        return self.read().withColumn("_newest", newest).where(F.col("v") == F.col("_newest")).select(*self.schema.fieldNames())
