"""Reading the documents table and counting into tables of a fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import fresh_dir, hadoop_fs

BLOCK = 1 << 14
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def land(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, so that later
    steps neither recompute it nor depend on the executors that made it. Its
    shuffle files go at once, the folder when the application ends."""
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    delete_on_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run created when the application ends."""
    fs, folder = hadoop_fs(spark, path)
    fs.deleteOnExit(folder)


def count_tables(df: DataFrame, indices: Callable[[pa.RecordBatch], Iterator[tuple[str, np.ndarray]]],
                 size: int) -> dict[str, np.ndarray]:
    """Count array indices below ``size`` over all rows, per named table.

    ``indices`` yields (table, indices) for a batch. Each task adds them up in
    its own array, the arrays are summed block by block after a shuffle, and
    the driver receives one array of ``size`` numbers per table, however many
    rows were counted. Callers bound the number of tables.
    """
    partial = pa.schema([("name", pa.string()), ("block", pa.int32()), ("counts", pa.binary())])

    def emit(tables):
        for name, counts in tables.items():
            for block in range(0, size, BLOCK):
                part = counts[block:block + BLOCK]
                if part.any():
                    yield pa.RecordBatch.from_pydict(
                        {"name": [name], "block": [block], "counts": [part.tobytes()]}, schema=partial)

    def count(batches):
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, found in indices(batch):
                if name not in tables:
                    tables[name] = np.zeros(size, np.int64)
                if len(found) * 8 > size:
                    tables[name] += np.bincount(found, minlength=size)
                else:
                    values, times = np.unique(found, return_counts=True)
                    tables[name][values] += times
        yield from emit(tables)

    def add(batches):
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for name, block, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                part = np.frombuffer(counts, np.int64)
                sums[name, block] = sums[name, block] + part if (name, block) in sums else part
        for (name, block), total in sums.items():
            yield pa.RecordBatch.from_pydict(
                {"name": [name], "block": [block], "counts": [total.tobytes()]}, schema=partial)

    ddl = "name string, block int, counts binary"
    summed = df.mapInArrow(count, ddl).repartition(F.col("name"), F.col("block")).mapInArrow(add, ddl)
    tables: dict[str, np.ndarray] = {}
    for name, block, counts in summed.collect():
        table = tables.setdefault(name, np.zeros(size, np.int64))
        table[block:block + BLOCK] = np.frombuffer(counts, np.int64)
    return tables
