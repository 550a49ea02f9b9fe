"""Column expressions shared by the operators; all are Spark built-ins."""

from candela.functions.columns import (
    BUCKET,
    buckets_of,
    coin,
    exchange_code,
    floor_day,
    parse_api_time,
    quote_asset,
    ratio_or_null,
    series_bucket,
    utc_date,
)

__all__ = [
    "BUCKET",
    "buckets_of",
    "coin",
    "exchange_code",
    "floor_day",
    "parse_api_time",
    "quote_asset",
    "ratio_or_null",
    "series_bucket",
    "utc_date",
]
