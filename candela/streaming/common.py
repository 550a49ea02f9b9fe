"""Shared pieces of the streaming jobs: the batch-folder layout and the run loop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.sources.storage import list_children

BATCH_COL = "batch"
BATCH_BYTES = 1 << 30


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COL}={batch_id}"


def read_batches(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows of the stored batches (all, or those with an id below ``before``) with their ``batch`` id."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType(), True)])
    done = [n for n in list_children(spark, root) if n.startswith(f"{BATCH_COL}=")]
    if not done:
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).option("basePath", root).parquet(root)
    if before is not None:
        df = df.filter(F.col(BATCH_COL) < before)
    return df


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the folder of one batch (a replayed batch overwrites its own earlier attempt)."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(batch_path(root, batch_id))


def run_file_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    apply: Callable[[DataFrame, int], None],
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> None:
    """Consume every file now in ``source`` (in arrival order) and stop; progress is kept in ``checkpoint``.

    Run it again with the same checkpoint to pick up files landed since, or
    to resume after a stop. A micro-batch takes files up to a gigabyte in all, so
    that every core has files to read and a backlog needs few batches;
    ``max_files_per_trigger`` limits their number instead.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    stream = spark.readStream.schema(schema).format(fmt).option(*limit).load(source)
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
