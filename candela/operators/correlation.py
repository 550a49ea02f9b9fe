"""Correlation of the returns of every two series.

The result holds a row for each pair of series, so the work is cut into blocks
of series: each task gets two blocks and correlates all their pairs with a few
matrix products. What is shuffled grows with the series times the blocks, never
with the pairs times the days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIRS = "asset_a string, asset_b string, n_days long, correlation double"


def correlate(names: np.ndarray, days: list[np.ndarray], values: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
    """Pearson correlation of the series at places ``left`` with those at ``right``, over the days that both have.

    With the same object for ``left`` and ``right`` each pair is given once. Pairs with fewer than two such days are left out; a series that is constant
    on them gives NULL.
    """
    calendar = np.unique(np.concatenate(days))
    known, x = np.zeros((len(names), len(calendar))), np.zeros((len(names), len(calendar)))
    for row, (d, v) in enumerate(zip(days, values)):
        at = np.searchsorted(calendar, d)
        known[row, at] = 1
        x[row, at] = v
    # Shifting a series changes no correlation and keeps the sums small.
    shifted = (x - x.sum(axis=1, keepdims=True) / known.sum(axis=1, keepdims=True)) * known
    a, b, ka, kb = shifted[left], shifted[right], known[left], known[right]
    n = ka @ kb.T
    enough = n >= 2
    i, j = np.nonzero(np.triu(enough, 1) if left is right else enough)
    n = n[i, j]
    sum_a, sum_b = (a @ kb.T)[i, j], (ka @ b.T)[i, j]
    squares_a, squares_b = ((a * a) @ kb.T)[i, j], (ka @ (b * b).T)[i, j]
    var_a, var_b = squares_a - sum_a**2 / n, squares_b - sum_b**2 / n
    sure = (var_a > 1e-6 * squares_a) & (var_b > 1e-6 * squares_b)
    out = np.full(len(n), np.nan)
    out[sure] = (((a @ b.T)[i, j] - sum_a * sum_b / n)[sure]) / np.sqrt(var_a[sure] * var_b[sure])
    for at in np.flatnonzero(~sure):  # next to no variation: computed from the values themselves
        both = (ka[i[at]] * kb[j[at]]).astype(bool)
        own, other = x[left[i[at]], both], x[right[j[at]], both]
        if np.ptp(own) > 0 and np.ptp(other) > 0:
            out[at] = np.corrcoef(own, other)[0, 1]
    first, second = names[left][i], names[right][j]
    swap = first > second
    frame = pd.DataFrame({"asset_a": np.where(swap, second, first), "asset_b": np.where(swap, first, second), "n_days": n.astype(np.int64)})
    frame["correlation"] = pd.Series(np.clip(out, -1, 1)).astype(object).where(~np.isnan(out), None)
    return frame


def return_correlation(changes: DataFrame, block_size: int = 500) -> DataFrame:
    """``asset_a, asset_b, n_days, correlation`` for every two series that share at least two days.

    ``changes`` has ``asset_pair``, ``date`` and ``change_pct``; rows with a NULL
    in one of them don't count. Of several rows for one day the largest change counts.
    """
    rows = changes.select("asset_pair", F.unix_date("date").alias("day"), "change_pct").dropna()
    known = rows.groupBy("asset_pair", "day").agg(F.max("change_pct").alias("change_pct"))
    blocks = -(-rows.select("asset_pair").distinct().count() // block_size) or 1
    points = F.collect_list(F.struct("day", "change_pct"))
    series = known.groupBy("asset_pair").agg(points.alias("points")).select(
        "asset_pair", F.col("points.day").alias("days"), F.col("points.change_pct").alias("changes"),
        F.pmod(F.xxhash64("asset_pair"), F.lit(blocks)).cast("int").alias("own"),
    )
    dealt = series.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def pairs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        names, own = rows["asset_pair"].to_numpy(object), rows["own"].to_numpy()
        left = np.flatnonzero(own == key[0])
        right = left if key[0] == key[1] else np.flatnonzero(own == key[1])
        return correlate(names, list(rows["days"]), list(rows["changes"]), left, right)

    return dealt.drop("other").groupBy("low", "high").applyInPandas(pairs, PAIRS)
