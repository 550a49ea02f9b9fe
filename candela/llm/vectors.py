"""Vectors of whole numbers, on which sums and distances are exact and don't depend on the order of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
LARGEST_SQUARE = 2.0**46  # longer vectors take no part: a percentage of their products would not be exact


def whole_vectors(rows: DataFrame, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``rows`` with ``vector_col`` times ``scale``, each component rounded down to a whole number.

    Rows are left out whose vector is null or empty, holds a null or a component
    that isn't finite, or is longer than about 8.4 million after scaling.
    """
    doubles = F.transform(vector_col, lambda x: x.cast("double") * scale)
    # NaN and infinite values fail the comparison of the squared length too; a null makes it null.
    square = F.aggregate(doubles, F.lit(0.0), lambda total, x: total + x * x)
    fits = (F.size(vector_col) > 0) & ~F.isnan(square) & (square <= LARGEST_SQUARE)
    return rows.where(fits).withColumn(vector_col, F.transform(doubles, lambda x: F.floor(x)))
