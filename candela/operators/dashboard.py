"""Dashboard queries: market overview, top movers and the market filter.

Indicators are computed over a series' full history first and filtered
afterwards, so the first bars inside a chosen time window still use the bars
before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import coin, exchange_code
from candela.operators.indicators import price_change


def market_overview(bars: DataFrame, lookback: int = 30) -> DataFrame:
    """Per series: last close and its change, and high, low and volume over the last ``lookback`` bars."""
    w = Window.partitionBy("asset_pair").orderBy(F.col("date").desc(), F.col("time_period_start").desc())
    recent = bars.withColumn("_back", F.row_number().over(w)).filter(F.col("_back") <= lookback)
    per = recent.groupBy("asset_pair").agg(
        F.min_by("date", "_back").alias("last_date"),
        F.min_by("price_close", "_back").alias("last_close"),
        F.max(F.when(F.col("_back") == 2, F.struct("price_close"))).alias("_prev"),
        F.max("price_high").alias("high_30"),
        F.min("price_low").alias("low_30"),
        F.sum("volume_traded").alias("volume_30"),
    )
    prev = F.col("_prev.price_close")
    pct = F.when(prev != 0, 100.0 * (F.col("last_close") - prev) / prev)
    return per.select(
        "asset_pair", exchange_code().alias("exchange_code"), coin().alias("coin"), "last_date", "last_close",
        prev.alias("prev_close"), pct.alias("change_pct"), "high_30", "low_30", "volume_30",
    )


def top_movers(bars: DataFrame, n: int = 5) -> DataFrame:
    """Per date, the ``n`` series with the largest absolute percent change (ties by symbol).

    ``row_number() <= n`` lets Spark keep a partial top-``n`` per date before
    the shuffle by date, so only a few rows per task cross the network.
    """
    changes = price_change(bars).filter(F.col("change_pct").isNotNull())
    w = Window.partitionBy("date").orderBy(F.abs("change_pct").desc(), F.col("asset_pair").asc())
    ranked = changes.withColumn("mover_rank", F.row_number().over(w)).filter(F.col("mover_rank") <= n)
    return ranked.select("date", "mover_rank", "asset_pair", "change_pct")


def filter_market(df: DataFrame, exchanges=None, coins=None, start=None, end=None, date_col: str = "date") -> DataFrame:
    """Rows whose exchange and coin are listed (None means any) and whose date is in ``[start, end]``."""
    cond = F.lit(True)
    if exchanges is not None:
        cond = cond & exchange_code().isin(list(exchanges))
    if coins is not None:
        cond = cond & coin().isin(list(coins))
    if start is not None:
        cond = cond & (F.col(date_col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(date_col) <= F.lit(end))
    return df.filter(cond)
