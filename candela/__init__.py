"""candela: a Spark-native analytics engine for market price bars (OHLCV).

The package turns raw trades, landed bar deliveries and raw API responses into
typed bar tables, technical indicators, data-quality reports, type-2 history
snapshots and per-series forecasts. Every operator is a function from
DataFrames to DataFrames built from Spark's own expressions, so Catalyst plans
it and the work is spread by series and key across the cluster.
"""

from candela.schema import BAR_COLUMNS, BAR_SCHEMA, FEED_SCHEMA

__all__ = ["BAR_COLUMNS", "BAR_SCHEMA", "FEED_SCHEMA"]
