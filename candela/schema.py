"""Fixed schemas of the bar tables, the trade stream and the raw API responses.

A bar is one OHLCV row for one series (``asset_pair``) and one period. The
column order matters: CSV files bind columns by position.
"""

from pyspark.sql import types as T

# The eleven bar columns, in the order every bar table and CSV file uses.
BAR_COLUMNS = [
    "time_period_start",
    "time_period_end",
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

_BAR_TYPES = {
    "time_period_start": T.TimestampType(),
    "time_period_end": T.TimestampType(),
    "time_open": T.TimestampType(),
    "time_close": T.TimestampType(),
    "price_open": T.DoubleType(),
    "price_high": T.DoubleType(),
    "price_low": T.DoubleType(),
    "price_close": T.DoubleType(),
    "volume_traded": T.DoubleType(),
    "trades_count": T.LongType(),
    "asset_pair": T.StringType(),
}

BAR_SCHEMA = T.StructType([T.StructField(c, _BAR_TYPES[c], True) for c in BAR_COLUMNS])

# The ten columns of one bar object in an API response (no symbol).
PAYLOAD_BAR_COLUMNS = BAR_COLUMNS[:10]
PAYLOAD_BAR_SCHEMA = T.StructType([T.StructField(c, _BAR_TYPES[c], True) for c in PAYLOAD_BAR_COLUMNS])

# A landed delivery: the bar columns plus the time the delivery landed.
FEED_SCHEMA = T.StructType(BAR_SCHEMA.fields + [T.StructField("fetched_at", T.TimestampType(), True)])
FEED_COLUMNS = BAR_COLUMNS + ["fetched_at"]

TRADE_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.LongType(), True),
        T.StructField("asset_pair", T.StringType(), True),
        T.StructField("exchange_trade_id", T.StringType(), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("size", T.DoubleType(), True),
        T.StructField("taker_side", T.StringType(), True),
    ]
)

MARKET_SCHEMA = T.StructType(
    [
        T.StructField("market_id", T.LongType(), True),
        T.StructField("asset_pair", T.StringType(), True),
        T.StructField("exchange_code", T.StringType(), True),
        T.StructField("market_type", T.StringType(), True),
        T.StructField("base_asset", T.StringType(), True),
        T.StructField("quote_asset", T.StringType(), True),
        T.StructField("display_name", T.StringType(), True),
        T.StructField("listed_at", T.TimestampType(), True),
        T.StructField("delisted_at", T.TimestampType(), True),
        T.StructField("price_decimals", T.IntegerType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType(), True),
        T.StructField("endpoint", T.StringType(), True),
        T.StructField("period_id", T.StringType(), True),
        T.StructField("asset_pair", T.StringType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("request_params", T.StringType(), True),
        T.StructField("status_code", T.IntegerType(), True),
        T.StructField("body_format", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

TABLE_SCHEMAS = {
    "markets": MARKET_SCHEMA,
    "trade_ticks": TRADE_SCHEMA,
    "daily_bar_feed": FEED_SCHEMA,
    "hourly_bar_feed": FEED_SCHEMA,
    "wide_bar_feed": FEED_SCHEMA,
    "bar_payloads": PAYLOAD_SCHEMA,
}
