"""Typed scans of the landed tables.

Every table is read with its fixed schema, never an inferred one, so a column
that drifts in type fails the scan instead of changing results downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.schema import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its explicit schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))
