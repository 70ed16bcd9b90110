"""Shard records by weighted rendezvous hashing.

Every (key, shard) pair draws an exponential waiting time from a hash, divided
by the shard's weight, and the shortest wait wins. A record's shard depends on
its key and the list of shards alone, so the order of rows, other records and
reruns don't matter, and a further shard takes records only into itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import documents

ROWS_PER_BUCKET = 1 << 18


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) of ``key`` among shards of these positive weights.
    A null key is a key of its own."""
    waits = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        waits.append(F.struct((-F.log((bits + F.lit(0.5)) * F.lit(2.0 ** -53)) / F.lit(float(weight))).alias("wait"),
                              F.lit(shard).alias("shard")))
    return (F.least(*waits) if len(waits) > 1 else waits[0])["shard"]


def shard_records(df: DataFrame, key: str, weights: Sequence[float], order: Sequence[Column] = ()) -> DataFrame:
    """``df`` with ``shard`` and ``slot``, the record's gapless position in its
    shard from 0. Positions follow ``key`` inside hash buckets of bounded size;
    ``order`` settles ties between rows that repeat a key. Columns named
    ``shard``, ``slot`` or ``_bucket`` are replaced.

    A shard is never sorted whole: each bucket numbers its own rows and starts
    where the buckets before it end. An empty table gives an empty table.
    """
    buckets = max(1, -(-df.count() // (ROWS_PER_BUCKET * len(weights))))
    placed = (df.withColumn("shard", rendezvous_shard(F.col(key), weights))
              .withColumn("_bucket", F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(buckets))))
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "_bucket").count()
               .select("shard", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy("shard", "_bucket").orderBy(F.col(key), *order)
    return (placed.withColumn("slot", F.row_number().over(inside) - 1)
            .join(offsets, ["shard", "_bucket"])
            .withColumn("slot", F.col("slot") + F.col("_offset")).drop("_bucket", "_offset"))


def document_shards(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Spread all documents over equal shards by ``doc_id``, with the shard each
    would have if there were one more. A null text has no bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, root).select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                                         F.crc32(text).alias("text_crc32"))
    placed = shard_records(rows, "doc_id", [1.0] * shards, [F.col("text_crc32"), F.col("size")])
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"),
                         rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
