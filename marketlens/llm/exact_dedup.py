"""Exact duplicate texts by most-significant-digit radix partitioning.

Documents start in one group. Each round splits every group by the next bytes
of its texts and sets aside the documents that are alone; a group whose texts
have ended holds equal texts. The pieces grow from round to round, so even very
long texts need few rounds, and nothing rests on digests being unequal.

A group is a key of an aggregation and of a join whose large partitions Spark
can split, so copies that make up a third of the table never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import documents, land

FIRST_PIECE = 64
GROWTH = 16


def without_space(text: Column) -> Column:
    """``text`` without the characters ``[\\x20\\x09-\\x0D]``; null gives an empty text."""
    text = F.coalesce(text, F.lit(""))
    for code in (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D):
        text = F.replace(text, F.lit(chr(code)), F.lit(""))
    return text


def radix_groups(rows: DataFrame, first_piece: int = FIRST_PIECE) -> DataFrame:
    """Groups of equal ``bytes`` among ``rows`` (``id``, ``bytes``): one row per
    member, ``id``, ``group`` (smallest id) and ``group_size``. Ids whose bytes
    occur once are left out; an empty table gives an empty table."""
    spark = rows.sparkSession
    open_rows = rows.select("id", F.lit(None).cast(rows.schema["id"].dataType).alias("group"), "bytes")
    found: list[DataFrame] = []
    width = first_piece
    while True:
        cut = open_rows.select("id", "group", F.substring("bytes", 1, width).alias("piece"),
                               F.expr(f"substring(bytes, {width + 1})").alias("bytes"))
        shared = (cut.groupBy("group", "piece").agg(F.min("id").alias("next"), F.count(F.lit(1)).alias("group_size"))
                  .where(F.col("group_size") > 1)
                  .select(F.col("group").alias("_group"), F.col("piece").alias("_piece"), "next", "group_size"))
        split = land(cut.join(shared, F.col("group").eqNullSafe(F.col("_group")) & (F.col("piece") == F.col("_piece")))
                     .select("id", F.col("next").alias("group"), "group_size", "bytes",
                             (F.octet_length("piece") < width).alias("ended")), "radix")
        found.append(split.where("ended").select("id", "group", "group_size"))
        open_rows = split.where(~F.col("ended")).select("id", "group", "bytes")
        if open_rows.isEmpty():
            break
        width *= GROWTH
    groups = found[0]
    for part in found[1:]:
        groups = groups.unionByName(part)
    return groups


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` of the text without white space.

    Of equal texts, the one with the most characters stays, then the smallest
    ``doc_id``. Null texts equal empty ones. Rows that repeat a ``doc_id`` and
    its text get equal answers.
    """
    rows = docs.select("doc_id", without_space(F.col("text")).alias("bare"),
                       F.length(F.coalesce("text", F.lit(""))).alias("chars"))
    ident = F.struct("doc_id", F.xxhash64("bare").alias("text"))
    groups = radix_groups(rows.select(ident.alias("id"), F.col("bare").cast("binary").alias("bytes")))
    told = rows.select("doc_id", F.xxhash64("bare").alias("_text"), "chars", F.sha2("bare", 256).alias("text_sha256"))
    members = groups.select(F.col("id.doc_id").alias("doc_id"), F.col("id.text").alias("_text"),
                            "group", "group_size").distinct()
    # a document that is alone is a group of its own, so that such rows don't share a null key
    joined = (told.join(members, ["doc_id", "_text"], "left")
              .withColumn("group", F.coalesce("group", F.struct("doc_id", F.col("_text").alias("text")))))
    best = (joined.where(F.col("group_size").isNotNull())
            .groupBy("group").agg(F.max(F.struct("chars", F.bitwise_not("doc_id").alias("rank"))).alias("best"))
            .select("group", F.bitwise_not("best.rank").alias("_keep")))
    keep = F.coalesce("_keep", "doc_id")
    return joined.join(best, "group", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Mark the exact duplicates among all documents."""
    return mark_exact_duplicates(documents(spark, root))
