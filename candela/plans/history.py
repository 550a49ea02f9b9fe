"""Type-2 revision history of daily bar values, taken by dated snapshot runs.

A run at time ``T`` sees, per bar, the latest delivery fetched in the three
days before ``T`` (the daily job resends the previous three days), with
``updated_at`` its fetch time. Each run stores only the versions that it opened
or closed, so the history can be read as any run left it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.operators import snapshot as snap
from candela.sources.storage import VersionedTable

KEY = ["asset_pair", "time_period_start"]
VALUES = ["price_close", "volume_traded"]


def presence(feed: DataFrame, run_times: list[str], window_days: int = 3) -> DataFrame:
    """Source rows of every run at once: per bar and run, the latest delivery in the run's window.

    A delivery is copied only to the few runs within ``window_days`` after it,
    and the scan skips deliveries outside all windows.
    """
    at = lambda t: F.lit(t).cast("timestamp")
    span = F.make_interval(days=F.lit(window_days))
    fetched = F.col("fetched_at")
    runs = F.array(*[F.struct(F.lit(i + 1).alias("_k"), at(t).alias("at")) for i, t in enumerate(run_times)])
    seen = F.filter(runs, lambda r: (fetched >= r["at"] - span) & (fetched < r["at"]))
    keyed = feed.filter((fetched >= at(min(run_times)) - span) & (fetched < at(max(run_times)))).dropna(subset=KEY)
    rows = keyed.select(*KEY, *VALUES, fetched.alias("updated_at"), F.explode(seen).alias("_run"))
    return snap.one_row_per_key(rows.select(*KEY, F.col("_run._k").alias("_k"), *VALUES, "updated_at"), [*KEY, "_k"])


class RunLog:
    """The changes of each run at ``root``: a folder for each job, and in it one for each run that changed something.

    After every ``state_every`` runs the whole history is stored as well, so that a
    reader needs the newest of these states and only the changes after it.
    """

    def __init__(self, spark: SparkSession, source: DataFrame, root: str, key: list[str] = KEY, values: list[str] = VALUES, state_every: int = 90):
        self.table = VersionedTable(spark, root)
        self.states = VersionedTable(spark, f"{root}/states")
        self.key, self.state_every = key, state_every
        fields = {f.name: f for f in source.schema.fields}
        self.schema = snap.snapshot_schema(T.StructType([fields[c] for c in [*key, *values]]))

    def last_run(self) -> int:
        return self.table.current_version() or 0

    def add(self, changes: DataFrame, before: int, last: int) -> None:
        """Store the versions from ``scd2_changes`` of the runs after number ``before`` up to ``last``."""
        opened = F.when(F.col("_opened") > 0, F.struct(F.col("_opened").alias("run"), F.lit(None).cast("timestamp").alias("valid_to")))
        closed = F.when(F.col("_closed").isNotNull(), F.struct(F.col("_closed").alias("run"), "valid_to"))
        rows = changes.withColumn("_change", F.explode(F.array_compact(F.array(opened, closed))))
        rows = rows.withColumn("valid_to", F.col("_change.valid_to")).withColumn("run", F.col("_change.run") + before)
        rows.select(*self.schema.fieldNames(), "run").write.mode("overwrite").partitionBy("run").parquet(self.table.version_path(last))
        if last - (self.states.current_version() or 0) >= self.state_every:
            self.states.replace(self.read(), version=last)

    def read(self, run: int | None = None) -> DataFrame:
        """The history as run number ``run`` left it, by default the last one."""
        spark, run = self.table.spark, run or self.last_run()
        since = max((v for v in self.states._versions() if v <= run), default=0)
        stored = spark.read.schema(self.schema).parquet(self.states.version_path(since)) if since else spark.createDataFrame([], self.schema)
        paths = [self.table.version_path(v) for v in self.table._versions() if v > since]
        if not paths or since == run:
            return stored
        schema = T.StructType([*self.schema.fields, T.StructField("run", T.IntegerType())])
        rows = spark.read.schema(schema).option("basePath", self.table.root).parquet(*paths).select(*schema.fieldNames())
        rows = rows.filter((F.col("run") > since) & (F.col("run") <= run)).unionByName(stored.withColumn("run", F.lit(since)))
        newest = Window.partitionBy(*self.key, "scd_id").orderBy(F.col("run").desc(), F.col("valid_to").desc_nulls_last())
        return rows.withColumn("_n", F.row_number().over(newest)).filter("_n = 1").select(*self.schema.fieldNames())


def run_snapshots(
    spark: SparkSession, feed: DataFrame, run_times: list[str], root: str, hard_deletes: bool = True, runs_per_job: int = 31
) -> DataFrame:
    """Apply the snapshot run of each time in ``run_times`` in order, from the stored state.

    One Spark job computes up to ``runs_per_job`` runs, exactly as if applied one
    by one, and stores the changes of each run by itself. A stopped replay
    resumes after the last job that finished.
    """
    log = RunLog(spark, feed, f"{root}/versions")
    done = log.last_run()
    while done < len(run_times):
        chunk = run_times[done : done + runs_per_job]
        log.add(snap.scd2_changes(log.read(), presence(feed, chunk), chunk, KEY, hard_deletes), done, done + len(chunk))
        done += len(chunk)
    return log.read().select(*KEY, "valid_from", *VALUES, "updated_at", "valid_to", "scd_id")


def daily_run_times(first_day: str, last_day: str, at: str = "09:00:00") -> list[str]:
    """One run time per day from ``first_day`` to ``last_day`` inclusive."""
    d0, d1 = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    return [f"{d0 + dt.timedelta(days=i)} {at}" for i in range((d1 - d0).days + 1)]
