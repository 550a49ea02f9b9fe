"""Column expressions for text and small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.session import ensure_checkpoint_dir, work_dir

# Words are runs of anything but the ASCII space and the control characters tab to carriage return.
SPACES = "[ \\t-\\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body``.

    An expression named inside a higher-order function would otherwise be
    evaluated again for every element that the function visits.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of ``text`` in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def positions(n: Column) -> Column:
    """0, 1, ..., n - 1; empty when ``n`` is not positive."""
    return F.when(n > 0, F.sequence(F.lit(0), n.cast("int") - 1)).otherwise(F.array().cast("array<int>"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so a lost executor costs no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read again, so that Spark knows its size when it plans joins."""
    path = work_dir(df.sparkSession, "text")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``most_rows`` rows, else as it is, for a shuffled join.

    For narrow rows only; ``df`` is counted, so it should be stored or small.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
