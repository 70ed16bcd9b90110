"""Partitioned Parquet tables that change as a whole.

A change writes new files beside the old ones, in a folder of their own per
partition (``<column>=<value>/version=<id>``). They count only once a manifest names
them: a small file with the version of every partition, numbered one up and put in
place by a single rename. A job that stops before that leaves the table as it was,
readers that opened an earlier manifest keep their files, and of two changes made
at once the later one fails instead of undoing the other.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import hadoop_fs, list_names, read_marker, write_marker


class VersionedTable:
    """The table under ``path`` with columns ``schema``, partitioned by ``column``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, column: str):
        self.spark, self.path, self.schema, self.column = spark, path.rstrip("/"), schema, column

    def manifest(self) -> tuple[int, dict[str, str]]:
        """The number of the current manifest (0 without one) and the version of each partition folder."""
        numbers = [int(n) for n in list_names(self.spark, f"{self.path}/manifests") if n.isdigit()]
        if not numbers:
            return 0, {}
        return max(numbers), json.loads(read_marker(self.spark, f"{self.path}/manifests/{max(numbers):010d}"))

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """The whole table, or the partitions in ``folders`` that it has."""
        live = self.manifest()[1]
        paths = [f"{self.path}/data/{folder}/version={live[folder]}" for folder in (folders or live) if folder in live]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).option("basePath", f"{self.path}/data").parquet(*paths)
                .select(*self.schema.names))

    def stage(self, df: DataFrame) -> dict[str, str]:
        """Write ``df`` as a new version of the partitions that it has rows of, and
        return those; the table stays as it is."""
        version = uuid.uuid4().hex
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        others = [c for c in self.schema.names if c != self.column]
        (df.select(*self.schema.names).repartitionByRange(n, self.column, others[0])
         .withColumn("version", F.lit(version)).sortWithinPartitions(self.column, others[0])
         .write.mode("append").partitionBy(self.column, "version").parquet(f"{self.path}/data"))
        fs, pattern = hadoop_fs(self.spark, f"{self.path}/data/*/version={version}")
        return {found.getPath().getParent().getName(): version for found in fs.globStatus(pattern)}

    def switch(self, number: int, changed: dict[str, str]) -> None:
        """Let the table have the ``changed`` partitions, given the manifest that they come from."""
        current, live = self.manifest()
        target = f"{self.path}/manifests/{number + 1:010d}"
        written = f"{self.path}/manifests/new-{uuid.uuid4().hex}"
        write_marker(self.spark, written, json.dumps(live | changed))
        fs, source = hadoop_fs(self.spark, written)
        if current != number or fs.exists(hadoop_fs(self.spark, target)[1]) or not fs.rename(source, hadoop_fs(self.spark, target)[1]):
            fs.delete(source, False)
            raise RuntimeError(f"{self.path} has changed since manifest {number}")

    def upsert(self, rows: DataFrame, keys: Sequence[str], values: Sequence[object] | None = None) -> None:
        """Put ``rows`` in the place of those that share their ``keys`` (unique in
        ``rows``, the partition column among them). Only partitions that ``rows`` has are
        read; callers that know their ``values`` save a pass over ``rows``."""
        number, live = self.manifest()
        if values is None:
            values = [r[0] for r in rows.select(F.col(self.column).cast("string")).distinct().collect()] if live else []
        touched = [f"{self.column}={value}" for value in values]
        if any(folder in live for folder in touched):
            rows = self.read(touched).join(rows.select(*keys), list(keys), "left_anti").unionByName(rows)
        self.switch(number, self.stage(rows))
