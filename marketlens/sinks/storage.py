"""Partitioned Parquet tables that are merged one partition at a time.

Parquet tables have no MERGE, so a merge is staged: the merged rows of the
touched partitions are first written to a staging folder (a Spark job that
commits as a whole), then copied over the table with dynamic partition
overwrite, which replaces exactly the partitions present in the staged rows
and leaves every other partition's files untouched. Staging also avoids
overwriting a path the same plan is reading.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens.session import path_exists


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str],
                      cluster_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a new table partitioned by ``partition_by`` (replacing ``path``).

    Rows are range-partitioned on the partition columns and then ``cluster_by``:
    each task writes a contiguous slice, so a partition value gets few files
    while a large partition value is still spread over several balanced tasks.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*partition_by, *cluster_by]
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ordered.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with its declared schema (partition columns included)."""
    columns = [f.name for f in schema.fields]
    return spark.read.schema(schema).parquet(path).select(*columns)


def read_partitioned_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if path_exists(spark, path):
        return read_partitioned(spark, path, schema)
    return spark.createDataFrame([], schema)


def stage(df: DataFrame, staging_path: str, partition_by: Sequence[str] = (),
          cluster_by: Sequence[str] = ()) -> None:
    """Write ``df`` to a staging folder. Partitioned data is range-partitioned
    on the partition and cluster columns first, so each partition value is
    written by few tasks (few files) while a large value still spreads."""
    if partition_by:
        write_partitioned(df, staging_path, partition_by, cluster_by)
    else:
        df.write.mode("overwrite").parquet(staging_path)


def swap_in_partitions(spark: SparkSession, staging_path: str, table_path: str,
                       schema: T.StructType, partition_by: Sequence[str]) -> None:
    """Replace the table's partitions that appear in the staged rows."""
    staged = read_partitioned(spark, staging_path, schema)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(table_path))


def replace_table(spark: SparkSession, df: DataFrame, table_path: str, staging_path: str,
                  schema: T.StructType) -> None:
    """Replace an unpartitioned table by ``df``, which may read that table:
    stage first, then copy the staged rows over the table."""
    stage(df, staging_path)
    spark.read.schema(schema).parquet(staging_path).write.mode("overwrite").parquet(table_path)


def insert_select(df: DataFrame, table_path: str, columns: Sequence[str],
                  partition_by: Sequence[str] = ()) -> None:
    """Append a query result into the named columns of a table."""
    writer = df.select(*columns).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table_path)


def write_bucketed(df: DataFrame, path: str, keys: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Write ``df`` as a new table under ``path`` whose files are grouped by a
    hash of ``keys``, and return it: joins and groupings on ``keys`` then read
    it in place, without a shuffle.

    Spark keeps bucketing in its catalog only, so the table is named there for
    as long as it takes to open it; the files stay when the name goes.
    """
    spark = df.sparkSession
    name = f"bucketed_{uuid.uuid4().hex}"
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.write.bucketBy(n, *keys).sortBy(*keys).option("path", path).option("compression", "zstd")
     .format("parquet").saveAsTable(name))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table
