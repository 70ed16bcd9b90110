"""Typed scans of the marketplace exports.

Every table is read with its declared schema (no inference), so Parquet
column pruning and filter pushdown apply to whatever the job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.schema import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of one table, as a query of its own."""
    return read_table(spark, root, name)
