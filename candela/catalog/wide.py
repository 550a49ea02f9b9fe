"""Queries over very many series, and over deliveries of open hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.operators import indicators as ind
from candela.operators import monitoring as mon
from candela.operators.deliveries import first_delivery_bars
from candela.operators.staging import staged_series
from candela.sources.tables import load


def _wide_bars(spark: SparkSession, root: str) -> DataFrame:
    feed = load(spark, root, "wide_bar_feed").dropna(subset=["asset_pair", "time_period_start"])
    return staged_series(first_delivery_bars(feed))


def many_series_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Moving averages, volatility and RSI of thousands of series."""
    out = ind.rsi(ind.volatility(ind.moving_avg(_wide_bars(spark, root))))
    return out.select("asset_pair", "date", "price_close", "ma_7_day", "ma_30_day", "volatility_7_day", "volatility_30_day", "rsi_14_day")


def exchange_spread(spark: SparkSession, root: str) -> DataFrame:
    """Where each coin closed lowest and highest per day, and how far apart."""
    return mon.exchange_spread(_wide_bars(spark, root))


def hourly_feed_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bars whose final delivery revised the one fetched while the hour was open."""
    return mon.open_bar_corrections(load(spark, root, "hourly_bar_feed"))
