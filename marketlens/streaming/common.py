"""Stream sources and the keyed upsert sink shared by the streaming jobs.

Each job reads a table as a file stream, keeps its memory of seen keys and its
running aggregates in Spark's checkpointed state store, and emits changed
aggregate rows in update mode. ``upsert_batch`` merges those rows into a
partitioned Parquet table: only the partitions a micro-batch touches are read,
merged (the batch's rows replace rows of the same key), staged and swapped in.
A retried micro-batch writes the same rows again, so the sink is idempotent,
and a restart from the checkpoint resumes where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.schema import SCHEMAS
from marketlens.session import fresh_dir, hadoop_fs, path_exists, remove_own_dir
from marketlens.sinks.storage import read_partitioned, stage, swap_in_partitions, write_partitioned
from marketlens.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table under ``root`` read as a file stream with its declared schema.

    The table may be one Parquet file or a folder of files; new files arriving
    in the folder become new micro-batches."""
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath) and not fs.getFileStatus(jpath).isDirectory():
        return reader.option("pathGlobFilter", jpath.getName()).parquet(str(jpath.getParent()))
    return reader.parquet(path)


def upsert_batch(batch: DataFrame, target: str, keys: Sequence[str], partition_by: Sequence[str],
                 schema: T.StructType) -> None:
    """Merge ``batch`` (one row per key) into the table at ``target``."""
    spark = batch.sparkSession
    columns = [f.name for f in schema.fields]
    # The micro-batch is landed once, so the merge below reads plain files and
    # never re-runs the stateful plan that produced it.
    landed = fresh_dir(spark, "upsert-batch")
    batch.select(*columns).write.parquet(landed)
    _merge(spark, spark.read.schema(schema).parquet(landed), target, keys, partition_by, schema)
    remove_own_dir(spark, landed)


def _merge(spark: SparkSession, batch: DataFrame, target: str, keys: Sequence[str],
           partition_by: Sequence[str], schema: T.StructType) -> None:
    if batch.isEmpty():
        return
    if not path_exists(spark, target):
        # first batch: nothing to merge with and nothing read from the target
        write_partitioned(batch, target, partition_by, keys)
        return
    # Partitions the batch touches, at most one row each; the semi join on
    # partition columns lets dynamic partition pruning skip every other one.
    touched = batch.select(*partition_by).distinct()
    existing = read_partitioned(spark, target, schema) \
        .join(touched, list(partition_by), "left_semi")
    kept = existing.join(batch.select(*keys), list(keys), "left_anti")
    merged = kept.unionByName(batch)
    staging = fresh_dir(spark, "upsert-stage")
    stage(merged, staging, partition_by, keys)
    swap_in_partitions(spark, staging, target, schema, partition_by)
    remove_own_dir(spark, staging)


def run_to_end(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
