"""Data-quality checks and bar validation.

A check counts failures and passes when it counts none, so an empty table
passes. Every check is one aggregate pass; the report is a small DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["model", "column_name", "check_name", "failures", "passed"]


def not_null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, failures, passed)``: the NULL count of each column, all in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot([], columns, "column_name", "failures")
    return long.select("column_name", F.col("failures").cast("long").alias("failures"), (F.col("failures") == 0).alias("passed"))


def duplicate_key_count(df: DataFrame, key: list[str]) -> DataFrame:
    """One row with the number of distinct non-NULL keys that occur in more than one row."""
    dups = df.dropna(subset=key).groupBy(*key).count().filter(F.col("count") > 1)
    return dups.agg(F.count(F.lit(1)).alias("failures"))


def unique_check(df: DataFrame, key: list[str], column_name: str) -> DataFrame:
    out = duplicate_key_count(df, key)
    return out.select(F.lit(column_name).alias("column_name"), "failures", (F.col("failures") == 0).alias("passed"))


def check_rows(model: str, checks: DataFrame, check_name: str) -> DataFrame:
    return checks.select(F.lit(model).alias("model"), "column_name", F.lit(check_name).alias("check_name"), "failures", "passed")


# The tests declared on the indicator tables: (model, not-null columns, unique key column).
INDICATOR_TESTS = [
    ("moving_avg", ["date", "price_close"], "date"),
    ("volatility", ["date"], "date"),
    ("rsi", ["date"], "date"),
    ("volume_trend", ["date"], "date"),
]


def indicator_report(tables: dict[str, DataFrame], series: str = "asset_pair") -> DataFrame:
    """The nine checks on the four indicator tables: not-null and per-series uniqueness of ``date``."""
    parts = []
    for model, not_null_cols, key_col in INDICATOR_TESTS:
        df = tables[model]
        parts.append(check_rows(model, not_null_counts(df, not_null_cols), "not_null"))
        parts.append(check_rows(model, unique_check(df, [series, key_col], key_col), "unique"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Bar rules in the order they are checked; the first failing one is the reason.
def bar_failure_reason(period: str = "1 day"):
    start, end = F.col("time_period_start"), F.col("time_period_end")
    o, h, lo, c = (F.col(x) for x in ("price_open", "price_high", "price_low", "price_close"))
    prices_null = o.isNull() | h.isNull() | lo.isNull() | c.isNull()
    bad_range = (h < lo) | (o < lo) | (o > h) | (c < lo) | (c > h)
    negative = (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0) | (F.col("volume_traded") < 0) | (F.col("trades_count") < 0)
    return (
        F.when(start.isNull() | F.col("asset_pair").isNull(), "null_key")
        .when(end.isNull() | (end != start + F.expr(f"INTERVAL {period}")), "bad_period")
        .when(prices_null, "null_price")
        .when(bad_range, "bad_range")
        .when(F.coalesce(negative, F.lit(False)), "negative")
    )


def validate_bars(bars: DataFrame, period: str = "1 day") -> tuple[DataFrame, DataFrame]:
    """Split bars into (clean, quarantined-with-reason) in one projection."""
    tagged = bars.withColumn("reason", bar_failure_reason(period))
    clean = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    return clean, bad
