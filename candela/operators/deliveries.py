"""Choosing which delivery of a bar counts.

A bar ``(asset_pair, time_period_start)`` may be delivered several times. The
daily table keeps the first delivery (later corrections are ignored); the
hourly table keeps the newest. A window over the bar key finds the chosen
``fetched_at`` and the rows of that delivery are kept; whole-row repeats are
removed in the same partitioning.

The rows are clustered by series first. A series holds a bounded number of
bars (about 1,100 daily or 2,200 hourly bars, times a few deliveries), so that
one exchange serves the delivery window, the de-duplication and every later
per-series indicator window: Catalyst plans no second shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.schema import BAR_COLUMNS

BAR_KEY = ["asset_pair", "time_period_start"]


def _with_key(df: DataFrame, key: list[str]) -> DataFrame:
    cond = None
    for k in key:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def delivery_rows(
    feed: DataFrame,
    pick: str = "first",
    key: list[str] = BAR_KEY,
    distinct: bool = True,
    stamp: str = "fetched_at",
    cluster_by: str | None = "asset_pair",
) -> DataFrame:
    """Rows of the first (``pick="first"``) or newest (``"latest"``) delivery of each keyed bar.

    Rows whose key has a NULL part are dropped. With ``distinct`` whole-row
    repeats count once; distinct rows tied on the chosen stamp are all kept.
    """
    if cluster_by:
        feed = feed.repartition(cluster_by)
    w = Window.partitionBy(*key)
    chosen = F.min(stamp).over(w) if pick == "first" else F.max(stamp).over(w)
    out = _with_key(feed, key).withColumn("_chosen", chosen).filter(F.col(stamp) == F.col("_chosen")).drop("_chosen")
    return out.dropDuplicates() if distinct else out


def first_delivery_bars(feed: DataFrame) -> DataFrame:
    """Stored daily bars: the earliest-fetched rows per bar, whole-row repeats once."""
    return delivery_rows(feed, "first")


def latest_delivery_bars(feed: DataFrame) -> DataFrame:
    """Current hourly bars: the newest-fetched rows per bar, whole-row repeats once."""
    return delivery_rows(feed, "latest")


def bar_columns(df: DataFrame) -> DataFrame:
    return df.select(*BAR_COLUMNS)
