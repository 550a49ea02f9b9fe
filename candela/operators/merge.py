"""Keyed merges of bar batches into raw bar tables.

Each function takes the table's current rows and a batch and returns the
table's next state; the jobs in ``candela.plans`` write that state. Keys are
compared with ``=``, so a NULL part never matches: such rows are always
inserted and never deleted.

The ``apply_*`` functions take a batch that holds many deliveries (rows sharing
a ``fetched_at``) and give the same result as applying the deliveries one by
one in ``fetched_at`` order, in a single pass: for each key they pick the
delivery that would survive. That keeps a backlog of deliveries one Spark job
instead of a driver loop with one job per delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


DAILY_KEY = ["time_period_start", "asset_pair"]
HOURLY_KEY = ["asset_pair", "time_period_start"]


def _keyed(df: DataFrame, key: list[str]):
    cond = None
    for k in key:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def restrict_to_batch_range(target: DataFrame, batch: DataFrame, column: str = "time_period_start") -> DataFrame:
    """Rows of ``target`` inside the batch's ``column`` range (a cheap two-value aggregate).

    The bounds become literal filters, so the Parquet scan skips row groups
    and, on a table partitioned by time, whole partitions.
    """
    lo, hi = batch.agg(F.min(column), F.max(column)).first()
    if lo is None:
        return target.limit(0)
    return target.filter((F.col(column) >= F.lit(lo)) & (F.col(column) <= F.lit(hi)))


def insert_only(target: DataFrame, batch: DataFrame, key: list[str] = DAILY_KEY) -> DataFrame:
    """Target plus every batch row whose key is not in the target; existing rows never change."""
    return target.unionByName(new_rows(target, batch, key))


def new_rows(target: DataFrame, batch: DataFrame, key: list[str] = DAILY_KEY) -> DataFrame:
    """The batch rows an insert-only merge adds (repeats and NULL keys included)."""
    return batch.join(target.select(*key), on=key, how="left_anti")


def delete_overlap(target: DataFrame, batch: DataFrame, key: list[str] = HOURLY_KEY) -> DataFrame:
    """Target rows whose key equals no batch row's key."""
    kept = target.join(batch.select(*key).filter(_keyed(batch, key)), on=key, how="left_anti")
    return kept.select(*target.columns)


def replace_by_key(target: DataFrame, batch: DataFrame, key: list[str] = HOURLY_KEY) -> DataFrame:
    """Upsert: target rows with a key in the batch are replaced by all the batch's rows."""
    return delete_overlap(target, batch, key).unionByName(batch.select(*target.columns))


def purge_recent(df: DataFrame, as_of, hours: int = 2, column: str = "time_period_start") -> DataFrame:
    """Drop rows starting at or after ``as_of - hours`` (future rows too); NULL starts survive."""
    cutoff = F.lit(as_of).cast(T.TimestampType()) - F.make_interval(hours=F.lit(hours))
    return df.filter((F.col(column) < cutoff) | F.col(column).isNull())


def apply_insert_only(target: DataFrame, deliveries: DataFrame, key: list[str] = DAILY_KEY, stamp: str = "fetched_at") -> DataFrame:
    """Apply many deliveries insert-only, in ``stamp`` order, to ``target``.

    A new key gets the rows of its earliest delivery (repeats within that
    delivery all inserted); rows with a NULL key part are all inserted.
    """
    return target.unionByName(insert_only_additions(target, deliveries, key, stamp).select(*target.columns))


def insert_only_additions(target: DataFrame, deliveries: DataFrame, key: list[str] = DAILY_KEY, stamp: str = "fetched_at") -> DataFrame:
    """The delivery rows that insert-only application adds to ``target`` (with ``stamp``)."""
    fresh = deliveries.join(target.select(*key), on=key, how="left_anti")
    first = F.min(stamp).over(Window.partitionBy(*key))
    return fresh.withColumn("_first", F.when(_keyed(fresh, key), first)).filter(
        F.col("_first").isNull() | (F.col(stamp) == F.col("_first"))
    ).drop("_first")


def apply_replace_by_key(target: DataFrame, deliveries: DataFrame, key: list[str] = HOURLY_KEY, stamp: str = "fetched_at") -> DataFrame:
    """Apply many deliveries as upserts, in ``stamp`` order, to ``target``.

    Each key ends with exactly the rows of its newest delivery; rows with a
    NULL key part are only ever added.
    """
    latest = F.max(stamp).over(Window.partitionBy(*key))
    ranked = deliveries.withColumn("_last", F.when(_keyed(deliveries, key), latest))
    chosen = ranked.filter(F.col("_last").isNull() | (F.col(stamp) == F.col("_last")))
    return delete_overlap(target, deliveries, key).unionByName(chosen.select(*target.columns))


def apply_runs_with_purge(
    target: DataFrame, runs: DataFrame, hours: int = 2, stamp: str = "fetched_at", series: str = "asset_pair"
) -> DataFrame:
    """Apply hourly runs (rows sharing a series and ``stamp``) in order, purging before each load.

    Each run, with ``as_of`` its stamp, deletes its series' rows starting at
    or after ``as_of - hours`` (NULL starts survive), deletes its series' rows
    whose start it redelivers, then appends its rows. In closed form a row
    survives when its start is NULL, or when no later run of the series
    redelivers its start and its start is before the next run's stamp minus
    ``hours``. Target rows count as older than every run.
    """
    micros = F.unix_micros(F.col(stamp))
    rows = target.withColumn("_f", F.lit(None).cast("long")).unionByName(
        runs.select(*target.columns, micros.alias("_f"))
    )
    rows = rows.withColumn("_fo", F.coalesce(F.col("_f"), F.lit(-(2**62))))
    # Ordered from the latest run back, so that the frame of later runs only grows along the series.
    later_runs = Window.partitionBy(series).orderBy(F.col("_fo").desc()).rangeBetween(Window.unboundedPreceding, -1)
    next_run = F.min("_f").over(later_runs)
    newest_for_key = F.max("_fo").over(Window.partitionBy(series, "time_period_start"))
    purge_us = hours * 3600 * 1_000_000
    start_us = F.unix_micros(F.col("time_period_start"))
    out = (
        rows.repartition(series)
        .withColumn("_next", next_run)
        .withColumn("_newest", newest_for_key)
        .filter(
            F.col("time_period_start").isNull()
            | ((F.col("_fo") == F.col("_newest")) & (F.col("_next").isNull() | (start_us < F.col("_next") - purge_us)))
        )
    )
    return out.select(*target.columns)
