"""Hourly bars built continuously from the trade stream, revised by late trades.

Each micro-batch stores its new trades by day, without those that earlier batches
hold (copies share ``ts``, so only the days that the batch touches are opened),
then aggregates them into partial bars per series and hour. Partial bars merge
exactly (minimum and maximum, sums, and open and close by the ordered
``(ts, trade_id)`` key), so the current bar is the merge of its partials,
however late a trade arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.operators.bars import valid_trades
from candela.schema import BAR_COLUMNS, TRADE_SCHEMA
from candela.streaming.common import batch_path, read_batches, run_file_stream, write_batch

_ORDER = T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("trade_id", T.LongType())])
PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("asset_pair", T.StringType()),
        T.StructField("time_period_start", T.TimestampType()),
        T.StructField("_first", _ORDER),
        T.StructField("_last", _ORDER),
        T.StructField("price_open", T.DoubleType()),
        T.StructField("price_close", T.DoubleType()),
        T.StructField("price_high", T.DoubleType()),
        T.StructField("price_low", T.DoubleType()),
        T.StructField("volume_traded", T.DoubleType()),
        T.StructField("trades_count", T.LongType()),
    ]
)
BAR_INPUTS = ["trade_id", "asset_pair", "ts", "price", "size"]
STORED_SCHEMA = T.StructType([*[TRADE_SCHEMA[c] for c in BAR_INPUTS], T.StructField("day", T.DateType())])


def partial_bars(trades: DataFrame, period: str = "hour") -> DataFrame:
    order = F.struct(F.col("ts"), F.col("trade_id"))
    return trades.groupBy("asset_pair", F.date_trunc(period, "ts").alias("time_period_start")).agg(
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
        F.min_by("price", order).alias("price_open"),
        F.max_by("price", order).alias("price_close"),
        F.max("price").alias("price_high"),
        F.min("price").alias("price_low"),
        F.sum("size").alias("volume_traded"),
        F.count(F.lit(1)).alias("trades_count"),
    )


def merge_partials(partials: DataFrame, period: str = "hour") -> DataFrame:
    """Current bars: the exact merge of all partial bars of each series and period."""
    bars = partials.groupBy("asset_pair", "time_period_start").agg(
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.min_by("price_open", "_first").alias("price_open"),
        F.max_by("price_close", "_last").alias("price_close"),
        F.max("price_high").alias("price_high"),
        F.min("price_low").alias("price_low"),
        F.sum("volume_traded").alias("volume_traded"),
        F.sum("trades_count").alias("trades_count"),
    )
    return bars.select(
        "time_period_start",
        (F.col("time_period_start") + F.expr(f"INTERVAL 1 {period}")).alias("time_period_end"),
        F.col("_first.ts").alias("time_open"),
        F.col("_last.ts").alias("time_close"),
        "price_open", "price_high", "price_low", "price_close", "volume_traded",
        F.col("trades_count").cast("long").alias("trades_count"),
        "asset_pair",
    ).select(*BAR_COLUMNS)


def stored_ids(spark: SparkSession, root: str, trades: DataFrame, before: int) -> DataFrame:
    """The ids that batches below ``before`` stored for the days of ``trades``."""
    days = [row[0] for row in trades.select("day").distinct().collect()]  # bounded by the length of the history
    return read_batches(spark, root, STORED_SCHEMA, before).filter(F.col("day").isin(days)).select("trade_id")


def trade_bar_stream(spark: SparkSession, source: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Consume landed trade files and store, per batch, the new trades and their partial bars."""
    trades_root, bars_root = f"{root}/trades", f"{root}/partials"

    def apply(batch: DataFrame, batch_id: int) -> None:
        trades = valid_trades(batch).select(*BAR_INPUTS, F.to_date("ts").alias("day"))
        new = trades.dropDuplicates(["trade_id"]).join(stored_ids(spark, trades_root, trades, batch_id), "trade_id", "left_anti")
        write_batch(new.hint("rebalance", "day"), trades_root, batch_id, ("day",))
        stored = spark.read.schema(STORED_SCHEMA).parquet(batch_path(trades_root, batch_id))
        write_batch(partial_bars(stored), bars_root, batch_id)

    run_file_stream(spark, source, TRADE_SCHEMA, apply, checkpoint, max_files_per_trigger)


def read_trade_bars(spark: SparkSession, root: str) -> DataFrame:
    return merge_partials(read_batches(spark, f"{root}/partials", PARTIAL_SCHEMA))
