"""Volume-spike alerts on hourly bars as deliveries stream in.

Each micro-batch stores its delivery rows by a hash of their series, then recomputes the alerts of the
series it touched from their current bars (a redelivered bar changes its own
flag and its followers'), and stores them with the list of touched series.
Readers take, per series, the alerts of the latest batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions import BUCKET, buckets_of, series_bucket
from candela.operators.deliveries import latest_delivery_bars
from candela.operators.indicators import volume_spikes
from candela.operators.staging import conform
from candela.schema import FEED_SCHEMA
from candela.streaming.common import BATCH_COL, read_batches, run_file_stream, write_batch

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("asset_pair", T.StringType()),
        T.StructField("time_period_start", T.TimestampType()),
        T.StructField("volume_traded", T.DoubleType()),
        T.StructField("avg_volume_30", T.DoubleType()),
        T.StructField("is_spike", T.BooleanType()),
    ]
)
TOUCHED_SCHEMA = T.StructType([T.StructField("asset_pair", T.StringType())])


def spike_alerts(bars: DataFrame, k: float = 2.0, lookback: int = 30) -> DataFrame:
    flagged = volume_spikes(bars, k, lookback, order="time_period_start")
    return flagged.filter("is_spike").select(*ALERT_SCHEMA.fieldNames())


def touched_deliveries(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """All deliveries up to a batch for the series in that batch, read only from these series' partitions."""
    touched = read_batches(spark, f"{root}/touched", TOUCHED_SCHEMA).filter(F.col(BATCH_COL) == batch_id).drop(BATCH_COL)
    log = read_batches(spark, f"{root}/deliveries", T.StructType([*FEED_SCHEMA.fields, T.StructField(BUCKET, T.IntegerType())]))
    near = log.filter((F.col(BATCH_COL) <= batch_id) & F.col(BUCKET).isin(buckets_of(touched)))
    return near.select(*FEED_SCHEMA.fieldNames()).join(touched, "asset_pair", "left_semi")


def volume_spike_stream(spark: SparkSession, source: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = conform(batch, FEED_SCHEMA).withColumn(BUCKET, series_bucket())
        write_batch(rows.hint("rebalance", BUCKET), f"{root}/deliveries", batch_id, (BUCKET,))
        write_batch(rows.select("asset_pair").filter(F.col("asset_pair").isNotNull()).distinct(), f"{root}/touched", batch_id)
        write_batch(spike_alerts(latest_delivery_bars(touched_deliveries(spark, root, batch_id))), f"{root}/alerts", batch_id)

    run_file_stream(spark, source, FEED_SCHEMA, apply, checkpoint, max_files_per_trigger)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Per series, the alerts of the latest batch that touched it."""
    touched = read_batches(spark, f"{root}/touched", TOUCHED_SCHEMA)
    last = touched.groupBy("asset_pair").agg(F.max(BATCH_COL).alias(BATCH_COL))
    alerts = read_batches(spark, f"{root}/alerts", ALERT_SCHEMA)
    return alerts.join(last, ["asset_pair", BATCH_COL], "inner").select(*ALERT_SCHEMA.fieldNames())
