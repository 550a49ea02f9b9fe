"""Landing of raw API responses: typed, symbol-tagged bars as CSV, and a quarantine with reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.schema import BAR_SCHEMA
from candela.sources import payloads as pl
from candela.sources.csv_bars import NULL_MARKER, TIME_FORMAT, from_one_line, to_one_line

LANDED_SCHEMA = T.StructType([T.StructField("payload_id", T.LongType(), True)] + BAR_SCHEMA.fields)
QUARANTINE_SCHEMA = "payload_id bigint, asset_pair string, reason string"


def write_landed(landed: DataFrame, path: str) -> None:
    (
        landed.select(*LANDED_SCHEMA.fieldNames())
        .withColumn("asset_pair", to_one_line(F.col("asset_pair")))
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("timestampFormat", TIME_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(LANDED_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("nullValue", NULL_MARKER)
        .option("recursiveFileLookup", True)
        .csv(path)
        .withColumn("asset_pair", from_one_line(F.col("asset_pair")))
    )


def land_payloads(spark: SparkSession, payloads: DataFrame, landed_path: str, quarantine_path: str) -> None:
    """Parse a set of responses; write landed bars as CSV with a header and the quarantine as Parquet."""
    landed, errors = pl.landed_bars(payloads)
    write_landed(landed, landed_path)
    errors.write.mode("overwrite").parquet(quarantine_path)
