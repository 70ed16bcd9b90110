"""From raw documents to token ids: filter, remove duplicates, mix, encode.

Each stage takes the rows that the one before it kept. ``run`` writes every
stage's rows to the shared folder and reads them back, so a lost executor costs
no more than a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import documents, land
from marketlens.llm.exact_dedup import mark_exact_duplicates
from marketlens.llm.mixing import mix_documents
from marketlens.llm.near_duplicates import near_duplicate_groups
from marketlens.llm.pieces import MODEL_FILE, encode_texts
from marketlens.llm.quality import quality_verdicts


def _key() -> Column:
    """Names a document: ids may be missing or shared by different texts."""
    return F.xxhash64("doc_id", "text")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", _key())


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is a ``doc_id`` of ``kept``."""
    return (docs.withColumn("_key", _key()).join(kept.select(F.col("doc_id").alias("_key")), "_key", "left_semi")
            .select(*docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without the documents that the quality rules reject."""
    return _only(docs, quality_verdicts(_keyed(docs)).where("kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts; a row that repeats its id and text goes as well."""
    return _only(docs, mark_exact_duplicates(_keyed(docs)).where("kept")).dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _only(docs, near_duplicate_groups(_keyed(docs)).where("doc_id = component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sources at their target weights; a row for each time a text or a part of it is taken."""
    mixed = mix_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else mixed


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each row, and the text they decode to."""
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.col("decoded").alias("text"))


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table in ``root``."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = land(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
