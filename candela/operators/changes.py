"""Which bars a set of deliveries changes, found run by run in one pass.

A bar ``(asset_pair, time_period_start)`` has the rows of its newest delivery. A
run takes in some deliveries; it changes a bar if the bar's rows differ after it.
The work is grouped by bar, so no task needs a whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.schema import BAR_COLUMNS

KEY = ["asset_pair", "time_period_start"]
VALUES = [c for c in BAR_COLUMNS if c not in KEY]


def newest_rows(deliveries: DataFrame, *by: str) -> DataFrame:
    """Per bar and ``by``, the rows of its newest delivery: ``fetched_at`` and ``rows``, an ordered array of values with their number."""
    counted = deliveries.dropna(subset=KEY).groupBy(*by, *KEY, "fetched_at", *VALUES).agg(F.count(F.lit(1)).alias("n"))
    rows = counted.groupBy(*by, *KEY, "fetched_at").agg(F.sort_array(F.collect_list(F.struct(*VALUES, "n"))).alias("rows"))
    return rows.groupBy(*by, *KEY).agg(F.max("fetched_at").alias("fetched_at"), F.max_by("rows", "fetched_at").alias("rows"))


def bar_changes(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The bars that each run in ``deliveries.run`` changes, where ``stored`` has the rows from before them.

    Returns the key, ``run``, ``fetched_at``, ``rows`` as the run leaves them,
    ``is_new`` for bars that were not there, and ``revised`` for those with other
    values than before. A delivery older than the one that a bar has changes nothing.
    """
    before = newest_rows(stored).select(F.lit(None).cast("long").alias("run"), *KEY, "fetched_at", "rows")
    states = before.unionByName(newest_rows(deliveries, "run").select("run", *KEY, "fetched_at", "rows"))
    in_order = Window.partitionBy(*KEY).orderBy(F.col("run").asc_nulls_first())
    newest = F.max("fetched_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    counting = states.withColumn("newest", newest).where(F.col("newest").isNull() | (F.col("fetched_at") >= F.col("newest")))
    values = lambda rows: F.transform(rows, lambda r: r.dropFields("n"))
    last = F.lag("rows").over(in_order)
    compared = counting.withColumn("last", last).where("run IS NOT NULL AND NOT rows <=> last")
    revised = F.col("last").isNotNull() & ~values(F.col("rows")).eqNullSafe(values(F.col("last")))
    return compared.select("run", *KEY, "fetched_at", "rows", F.col("last").isNull().alias("is_new"), revised.alias("revised"))


def changed_rows(changes: DataFrame) -> DataFrame:
    """The rows in ``changes.rows``, each as often as it was delivered, with ``run`` and ``fetched_at``."""
    rows = changes.select("run", *KEY, "fetched_at", F.inline("rows"))
    return rows.withColumn("n", F.explode(F.array_repeat("n", F.col("n").cast("int")))).select(*BAR_COLUMNS, "fetched_at", "run")
