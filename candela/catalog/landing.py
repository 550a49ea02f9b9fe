"""Payload landing queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.plans import landing as ld
from candela.session import work_dir
from candela.sources import payloads as pl
from candela.sources.tables import load


def payload_landing(spark: SparkSession, root: str) -> DataFrame:
    """Responses landed as typed, tagged bars (CSV), with unloadable ones quarantined."""
    base = work_dir(spark, "landing")
    ld.land_payloads(spark, load(spark, root, "bar_payloads"), f"{base}/bars", f"{base}/quarantine")
    return ld.read_landed(spark, f"{base}/bars")


def payload_errors(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine: responses that cannot be loaded, with the first failing rule, written as a table."""
    base = work_dir(spark, "quarantine")
    pl.payload_errors(load(spark, root, "bar_payloads")).write.mode("overwrite").parquet(base)
    return spark.read.schema(ld.QUARANTINE_SCHEMA).parquet(base)
