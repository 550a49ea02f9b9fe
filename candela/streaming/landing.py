"""Streaming landing of raw API responses, with the same rows and quarantine as the batch landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from candela.plans import landing as ld
from candela.schema import PAYLOAD_SCHEMA
from candela.sources import payloads as pl
from candela.streaming.common import batch_path, read_batches, run_file_stream

QUARANTINE = T.StructType(
    [T.StructField("payload_id", T.LongType()), T.StructField("asset_pair", T.StringType()), T.StructField("reason", T.StringType())]
)


def payload_stream(spark: SparkSession, source: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Land each micro-batch of responses: bars as CSV under ``root/bars``, rejects under ``root/quarantine``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        landed, errors = pl.landed_bars(batch)
        ld.write_landed(landed, batch_path(f"{root}/bars", batch_id))
        errors.write.mode("overwrite").parquet(batch_path(f"{root}/quarantine", batch_id))

    run_file_stream(spark, source, PAYLOAD_SCHEMA, apply, checkpoint, max_files_per_trigger)


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    return ld.read_landed(spark, f"{root}/bars")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/quarantine", QUARANTINE)
