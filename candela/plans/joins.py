"""Join strategy helpers.

A side is broadcast only after its row count is checked against a bound;
beyond the bound the join stays a shuffle join, which adaptive execution can
split when one key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counted with a limit, so a big side stops early)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on, how: str, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its size is proven small."""
    if fits_broadcast(small, max_broadcast_rows):
        small = F.broadcast(small)
    return big.join(small, on, how)
