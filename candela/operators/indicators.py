"""Technical indicators per series: moving averages, volatility, RSI and volume measures.

Frames count **bars**, not days: gaps are not filled and the first bars of a
series use shorter frames. Every window is partitioned by series, so series
never mix and the work spreads over the cluster by ``asset_pair`` (a series
holds at most a few thousand bars, so one partition of a window stays small).
All frames of one table share one ordering and plan as a single exchange,
sort and window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import ratio_or_null

SERIES = "asset_pair"


def series_window(order: str = "date", tiebreak: str | None = "time_period_start"):
    cols = [order] + ([tiebreak] if tiebreak and tiebreak != order else [])
    return Window.partitionBy(SERIES).orderBy(*cols)


def trailing(n: int, order: str = "date", tiebreak: str | None = "time_period_start"):
    """The bar and up to ``n - 1`` preceding bars."""
    return series_window(order, tiebreak).rowsBetween(-(n - 1), 0)


def _has(df: DataFrame, c: str) -> bool:
    return c in df.columns


def _tiebreak(df: DataFrame, order: str) -> str | None:
    return "time_period_start" if _has(df, "time_period_start") and order != "time_period_start" else None


def moving_avg(df: DataFrame, windows=(7, 30), price: str = "price_close", order: str = "date", names=None) -> DataFrame:
    """Mean of the non-NULL closes over the trailing ``n`` bars for each ``n``."""
    tb = _tiebreak(df, order)
    names = names or [f"ma_{n}_day" for n in windows]
    return df.select(
        "*", *[F.avg(price).over(trailing(n, order, tb)).alias(name) for n, name in zip(windows, names)]
    )


def volatility(df: DataFrame, windows=(7, 30), price: str = "price_close", order: str = "date", names=None) -> DataFrame:
    """Sample standard deviation of the close levels over the trailing ``n`` bars (not annualised)."""
    tb = _tiebreak(df, order)
    names = names or [f"volatility_{n}_day" for n in windows]
    return df.select(
        "*", *[F.stddev_samp(price).over(trailing(n, order, tb)).alias(name) for n, name in zip(windows, names)]
    )


def prev_close(df: DataFrame, price: str = "price_close", order: str = "date") -> DataFrame:
    """The preceding bar's close in the series, NULL on the first bar."""
    return df.withColumn("prev_close", F.lag(price).over(series_window(order, _tiebreak(df, order))))


def gain_loss_columns(change: Column) -> tuple[Column, Column]:
    """Split a change into a non-negative gain and loss; a NULL change gives 0 and 0."""
    gain = F.when(change > 0, change).otherwise(F.lit(0.0))
    loss = F.when(change < 0, -change).otherwise(F.lit(0.0))
    return gain, loss


def gains_losses(df: DataFrame, price: str = "price_close", order: str = "date") -> DataFrame:
    change = F.col(price) - F.lag(price).over(series_window(order, _tiebreak(df, order)))
    gain, loss = gain_loss_columns(change)
    return df.withColumn("gain", gain).withColumn("loss", loss)


def rsi_value(avg_gain: Column, avg_loss: Column) -> Column:
    """RSI from plain means: 100 when the mean loss is 0, else ``100 - 100 / (1 + gain / loss)``."""
    return F.when(avg_loss == 0, F.lit(100.0)).otherwise(100.0 - 100.0 / (1.0 + avg_gain / avg_loss))


def rsi(df: DataFrame, period: int = 14, price: str = "price_close", order: str = "date", name: str | None = None) -> DataFrame:
    """Relative strength index with plain ``period``-bar means of gains and losses."""
    tb = _tiebreak(df, order)
    frame = trailing(period, order, tb)
    staged = gains_losses(df, price, order)
    out = staged.withColumn("avg_gain", F.avg("gain").over(frame)).withColumn("avg_loss", F.avg("loss").over(frame))
    return out.withColumn(name or f"rsi_{period}_day", rsi_value(F.col("avg_gain"), F.col("avg_loss"))).drop("gain", "loss")


def volume_trend(df: DataFrame, price: str = "price_close", volume: str = "volume_traded") -> DataFrame:
    """Close divided by volume, NULL when the volume is 0 or NULL."""
    return df.withColumn("price_volume_ratio", ratio_or_null(price, volume))


def price_change(df: DataFrame, price: str = "price_close", order: str = "date") -> DataFrame:
    """Absolute and percent change from the preceding bar's close."""
    out = prev_close(df, price, order)
    change = F.col(price) - F.col("prev_close")
    pct = F.when(F.col("prev_close") != 0, 100.0 * change / F.col("prev_close"))
    return out.withColumn("change", change).withColumn("change_pct", pct)


def volume_spikes(df: DataFrame, k: float = 2.0, lookback: int = 30, volume: str = "volume_traded", order: str = "date") -> DataFrame:
    """Flag bars whose volume exceeds ``k`` times the mean of the previous ``lookback`` bars.

    The bar itself is excluded from the mean; a bar with no history, or a NULL
    side, is never a spike.
    """
    frame = series_window(order, _tiebreak(df, order)).rowsBetween(-lookback, -1)
    avg = F.avg(volume).over(frame)
    out = df.withColumn("avg_volume_30" if lookback == 30 else f"avg_volume_{lookback}", avg)
    avg_col = out.columns[-1]
    return out.withColumn("is_spike", F.coalesce(F.col(volume) > k * F.col(avg_col), F.lit(False)))


def all_indicators(df: DataFrame, order: str = "date") -> DataFrame:
    """Moving averages, volatility, RSI and the volume ratio in one pass over one ordering."""
    out = moving_avg(df, order=order)
    out = volatility(out, order=order)
    out = rsi(out, order=order)
    return volume_trend(out)
