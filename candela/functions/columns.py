"""Small column expressions over bar and symbol columns.

Symbols are shaped ``EXCHANGE_MARKET_BASE_QUOTE``; the helpers take the parts
as text, exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exchange_code(symbol="asset_pair") -> Column:
    """Text before the first underscore."""
    return F.substring_index(_col(symbol), "_", 1)


def coin(symbol="asset_pair") -> Column:
    """Third underscore-separated part (the base asset); NULL when absent."""
    return F.get(F.split(_col(symbol), "_", -1), 2)


def quote_asset(symbol="asset_pair") -> Column:
    """Text after the last underscore."""
    return F.substring_index(_col(symbol), "_", -1)


def utc_date(ts="time_period_end") -> Column:
    """Calendar date of a timestamp in the session time zone (UTC)."""
    return F.to_date(_col(ts))


def floor_day(ts="time_period_start") -> Column:
    """The timestamp's day at 00:00."""
    return F.date_trunc("day", _col(ts))


def parse_api_time(text) -> Column:
    """Parse API time text (ISO-8601 with up to 7 fractional digits and ``Z``, or a bare date).

    Digits beyond microseconds are truncated; text that is not a time gives NULL.
    """
    return F.try_to_timestamp(_col(text))


def ratio_or_null(num, den) -> Column:
    """``num / den``, NULL when the denominator is 0 or NULL."""
    return _col(num) / F.nullif(_col(den), F.lit(0.0))


# Partition column of tables that are stored by a hash of the series, and its number of values.
BUCKET, BUCKETS = "series_bucket", 64


def series_bucket(series: str = "asset_pair") -> Column:
    """The partition that holds a series, from 0 to 63."""
    return F.pmod(F.hash(series), F.lit(BUCKETS))


def buckets_of(rows: DataFrame) -> list[int]:
    """The partitions of the series in ``rows``."""
    return [row[0] for row in rows.select(series_bucket()).distinct().collect()]
