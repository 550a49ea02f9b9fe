"""Projections and filters that shape raw bars before analysis."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions import floor_day, utc_date
from candela.schema import BAR_COLUMNS, BAR_SCHEMA

STAGED_COLUMNS = [
    "date",
    "time_open",
    "time_close",
    "price_open",
    "price_high",
    "price_low",
    "price_close",
    "volume_traded",
    "trades_count",
    "asset_pair",
]


def stage_daily_bars(bars: DataFrame, date_from: str = "end") -> DataFrame:
    """The staging projection: ``date`` from the period end (or start), period bounds dropped.

    Dating a daily bar by its end means a bar that starts on 1 May is dated
    2 May; ``date_from="start"`` dates it by its start instead.
    """
    source = "time_period_end" if date_from == "end" else "time_period_start"
    return bars.select(utc_date(source).alias("date"), *STAGED_COLUMNS[1:])


def staged_series(bars: DataFrame, date_from: str = "end") -> DataFrame:
    """Staged bars with a date, ready for per-series windows (NULL dates dropped).

    ``time_period_start`` is kept to order bars that share a date.
    """
    source = "time_period_end" if date_from == "end" else "time_period_start"
    return bars.select(utc_date(source).alias("date"), *[c for c in BAR_COLUMNS]).filter(F.col("date").isNotNull())


def normalize_period_start(df: DataFrame) -> DataFrame:
    """Floor ``time_period_start`` to the UTC day; other columns unchanged, order kept."""
    return df.withColumn("time_period_start", floor_day("time_period_start"))


def lookback_range(df: DataFrame, as_of: dt.datetime | str, days: int = 1095, column: str = "time_period_start") -> DataFrame:
    """Rows whose start lies in ``[day - days, day)``, where ``day`` is ``as_of``'s UTC midnight.

    The bounds are constants, so the filter reaches the Parquet scan.
    """
    day = F.date_trunc("day", F.lit(as_of).cast(T.TimestampType()))
    lower = day - F.make_interval(days=F.lit(days))
    return df.filter((F.col(column) >= lower) & (F.col(column) < day))


def capped_history(bars: DataFrame, as_of, days: int = 1095, limit: int = 2000) -> DataFrame:
    """Per series, the earliest ``limit`` bars inside the lookback, as a history request returns them."""
    w = Window.partitionBy("asset_pair").orderBy("time_period_start")
    return (
        lookback_range(bars, as_of, days)
        .withColumn("_n", F.row_number().over(w))
        .filter(F.col("_n") <= limit)
        .select(*BAR_COLUMNS)
    )


def latest_bars(bars: DataFrame, n: int = 1) -> DataFrame:
    """Per series, the ``n`` bars with the greatest start, as a latest-bar request returns them."""
    w = Window.partitionBy("asset_pair").orderBy(F.col("time_period_start").desc())
    return bars.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= n).select(*BAR_COLUMNS)


def training_series(bars: DataFrame, target: str = "price_open") -> DataFrame:
    """The forecast's training input: period start, target price and series."""
    return bars.select("time_period_start", target, "asset_pair")


def conform(batch: DataFrame, schema: T.StructType = BAR_SCHEMA) -> DataFrame:
    """Select ``batch``'s columns by name into ``schema``'s order and cast them to its types.

    Columns the target lacks are dropped; a column the batch lacks is NULL.
    """
    present = set(batch.columns)
    cols = []
    for field in schema.fields:
        src = F.col(field.name) if field.name in present else F.lit(None)
        cols.append(src.cast(field.dataType).alias(field.name))
    return batch.select(*cols)


def tag_series(bars: DataFrame, symbol) -> DataFrame:
    """Add the requested symbol as the last column ``asset_pair`` (a literal or a column)."""
    value = symbol if not isinstance(symbol, str) else F.lit(symbol)
    return bars.withColumn("asset_pair", value)
