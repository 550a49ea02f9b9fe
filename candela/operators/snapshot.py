"""Type-2 history snapshots (slowly changing dimension, timestamp strategy).

A snapshot table holds versions of each key with ``valid_from`` and
``valid_to`` (NULL while open). One run compares the open versions with the
current source rows, in one full outer join on the key:

* a key with no open version is inserted, valid from its ``updated_at``, or
  from its last ``valid_to`` when that is later, so versions never overlap;
* a later ``updated_at`` closes the open version at that time and opens a new
  one; an equal or earlier one changes nothing, even if values differ;
* with ``hard_deletes``, an open version whose key left the source is closed
  at the run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

META = ["updated_at", "valid_from", "valid_to", "scd_id"]


def snapshot_schema(source_schema: T.StructType) -> T.StructType:
    fields = [f for f in source_schema.fields if f.name != "updated_at"]
    return T.StructType(
        fields
        + [
            T.StructField("updated_at", T.TimestampType(), True),
            T.StructField("valid_from", T.TimestampType(), True),
            T.StructField("valid_to", T.TimestampType(), True),
            T.StructField("scd_id", T.StringType(), True),
        ]
    )


def one_row_per_key(source: DataFrame, key: list[str], updated_at: str = "updated_at") -> DataFrame:
    """Keep one source row per key: the latest ``updated_at``, ties broken by the row's values."""
    others = [c for c in source.columns if c not in key and c != updated_at]
    w = Window.partitionBy(*key).orderBy(F.col(updated_at).desc(), *[F.col(c).asc_nulls_last() for c in others])
    return source.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def scd_id(key: list[str], valid_from: str = "valid_from"):
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key] + [F.col(valid_from).cast("string")]
    return F.md5(F.concat_ws("|", *parts))


def scd2_step(history: DataFrame, source: DataFrame, key: list[str], as_of, hard_deletes: bool = False) -> DataFrame:
    """Apply one snapshot run at time ``as_of``; ``source`` has the key, values and ``updated_at``."""
    values = [c for c in source.columns if c not in key and c != "updated_at"]
    src = one_row_per_key(source.filter(F.col("updated_at").isNotNull()), key)
    is_open = F.col("valid_to").isNull()
    open_v = history.filter(is_open)
    closed = history.filter(~is_open)
    last_to = closed.groupBy(*key).agg(F.max("valid_to").alias("_last_to"))

    o = open_v.select(*key, *[F.col(c).alias(f"_o_{c}") for c in values + META])
    s = src.select(*key, *[F.col(c).alias(f"_s_{c}") for c in values + ["updated_at"]])
    j = o.join(s, on=key, how="full_outer").join(last_to, on=key, how="left")

    has_o = F.col("_o_valid_from").isNotNull()
    has_s = F.col("_s_updated_at").isNotNull()
    newer = has_o & has_s & (F.col("_s_updated_at") > F.col("_o_updated_at"))
    run_ts = F.lit(as_of).cast(T.TimestampType())

    close_at = (
        F.when(newer, F.col("_s_updated_at"))
        .when(has_o & ~has_s & F.lit(hard_deletes), run_ts)
        .otherwise(F.lit(None).cast(T.TimestampType()))
    )
    kept_or_closed = j.filter(has_o).select(
        *key,
        *[F.col(f"_o_{c}").alias(c) for c in values],
        F.col("_o_updated_at").alias("updated_at"),
        F.col("_o_valid_from").alias("valid_from"),
        close_at.alias("valid_to"),
        F.col("_o_scd_id").alias("scd_id"),
    )
    start = F.when(has_o, F.col("_s_updated_at")).otherwise(F.greatest(F.col("_s_updated_at"), F.col("_last_to")))
    inserted = (
        j.filter(has_s & (~has_o | newer))
        .select(
            *key,
            *[F.col(f"_s_{c}").alias(c) for c in values],
            F.col("_s_updated_at").alias("updated_at"),
            start.alias("valid_from"),
            F.lit(None).cast(T.TimestampType()).alias("valid_to"),
        )
        .withColumn("scd_id", scd_id(key))
    )
    cols = [*key, *values, *META]
    return closed.select(*cols).unionByName(kept_or_closed.select(*cols)).unionByName(inserted.select(*cols))


def as_of(history: DataFrame, instant) -> DataFrame:
    """The version of each key that was valid at ``instant``."""
    t = F.lit(instant).cast(T.TimestampType())
    return history.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))


def scd2_runs(history: DataFrame, presence: DataFrame, run_times: list, key: list[str], hard_deletes: bool = True) -> DataFrame:
    """Apply several snapshot runs at once; equal to applying ``scd2_step`` run by run."""
    changed = scd2_changes(history, presence, run_times, key, hard_deletes).drop("_opened", "_closed")
    return history.filter(F.col("valid_to").isNotNull()).select(*changed.columns).unionByName(changed)


def scd2_changes(history: DataFrame, presence: DataFrame, run_times: list, key: list[str], hard_deletes: bool = True) -> DataFrame:
    """The versions that are open in ``history`` or opened by the runs, as the last run leaves them.

    ``_opened`` and ``_closed`` number the runs that did so: 0 for versions from
    ``history``, NULL while open.

    ``presence`` holds one row per key and run in which the key is in the
    source: the key, ``_k`` (1-based run index into ``run_times``),
    ``updated_at`` and the value columns. Per key, runs where it is present
    form segments (with ``hard_deletes`` a run without the key ends a segment
    and closes the open version at that run's time). Inside a segment a new
    version starts whenever ``updated_at`` exceeds every earlier one of the
    segment. The open version of ``history`` enters as run 0. Everything is
    window functions over one partitioning by key, so the work is one shuffle
    however many runs are applied.
    """
    values = [c for c in presence.columns if c not in key and c not in ("_k", "updated_at")]
    n = len(run_times)
    times = F.array(*[F.lit(t).cast(T.TimestampType()) for t in run_times])
    is_open = F.col("valid_to").isNull()
    closed = history.filter(~is_open)
    last_to = closed.groupBy(*key).agg(F.max("valid_to").alias("_closed_to"))
    state = history.filter(is_open).select(
        *key, *values, "updated_at", F.lit(0).alias("_k"),
        F.col("valid_from").alias("_state_from"), F.col("scd_id").alias("_state_id"),
    )
    src = presence.select(
        *key, *values, "updated_at", F.col("_k").cast("int").alias("_k"),
        F.lit(None).cast(T.TimestampType()).alias("_state_from"), F.lit(None).cast(T.StringType()).alias("_state_id"),
    )
    rows = state.unionByName(src).join(last_to, key, "left")

    w = Window.partitionBy(*key).orderBy("_k")
    prev_k = F.lag("_k").over(w)
    seg_start = prev_k.isNull() | (F.lit(hard_deletes) & (prev_k != F.col("_k") - 1))
    rows = rows.withColumn("_seg_start", seg_start)
    rows = rows.withColumn("_seg", F.sum(F.col("_seg_start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    ws = Window.partitionBy(*key, "_seg").orderBy("_k")
    prev_max = F.max("updated_at").over(ws.rowsBetween(Window.unboundedPreceding, -1))
    seg_last = F.max("_k").over(Window.partitionBy(*key, "_seg"))
    close = F.when(F.lit(hard_deletes) & (seg_last < n), F.element_at(times, seg_last + 1))
    starts = (
        rows.withColumn("_vstart", F.col("_seg_start") | (F.col("updated_at") > prev_max))
        .withColumn("_seg_close", close)
        .withColumn("_seg_last", seg_last)
        .filter("_vstart")
    )
    next_u = F.lead("updated_at").over(ws)
    closing_run = F.coalesce(F.lead("_k").over(ws), F.when(F.lit(hard_deletes) & (F.col("_seg_last") < n), F.col("_seg_last") + 1))
    prev_close = F.lag("_seg_close").over(Window.partitionBy(*key).orderBy("_k"))
    from_ = (
        F.when(F.col("_state_from").isNotNull(), F.col("_state_from"))
        .when(F.col("_seg_start"), F.greatest(F.col("updated_at"), prev_close, F.col("_closed_to")))
        .otherwise(F.col("updated_at"))
    )
    versions = (
        starts.withColumn("valid_to", F.coalesce(next_u, F.col("_seg_close")))
        .withColumn("valid_from", from_)
        .withColumn("scd_id", F.coalesce(F.col("_state_id"), scd_id(key)))
        .withColumn("_closed", closing_run)
    )
    return versions.select(*key, *values, *META, F.col("_k").alias("_opened"), "_closed")
