"""Remove word passages that an earlier document already holds.

Passages are found by doubling: short windows that no other document repeats
rule out every longer window around them, so only windows around repeated short
ones are looked at again at twice the length, until the length that counts is
reached or none is left. Below that length a long window is represented by the
smallest hash among the short windows inside it. Equal long windows choose equal
representatives, so a fraction of all short windows is enough to lose nothing.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import documents, land
from marketlens.llm.words import Words, joined_words, span_hashes, word_chunks

WINDOW = 50
FIRST_LENGTH = 25


def representatives(words: Words, window: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every window, and the smallest hash among the runs of
    ``length`` words inside it."""
    first = words.window_starts(window)
    starts = words.window_starts(length)
    low = np.full(len(words.starts), np.iinfo(np.uint64).max, np.uint64)
    low[starts] = span_hashes(words.hashes(), starts, starts + length)
    reach, span = window - length + 1, 1
    while span < reach:
        step = min(span, reach - span)
        low[:-step] = np.minimum(low[:-step], low[step:])
        span += step
    return first, low[first]


def _per_document(words: Words, first: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    bounds = np.searchsorted(first, words.docs)
    return [np.unique(values[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _digest(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


def _repeated(found: DataFrame) -> DataFrame:
    """``doc_id``, ``first_doc`` and ``hash`` of the hashes (``doc_id``,
    ``hashes``) that more than one document holds."""
    single = found.select("doc_id", F.explode("hashes").alias("hash"))
    shared = (single.groupBy("hash").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
              .where("first_doc < last_doc").drop("last_doc"))
    return single.join(shared, "hash")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, first_length: int = FIRST_LENGTH) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_words``,
    ``n_removed``, ``kept_sha256`` and ``kept_text`` (null if nothing went).

    A word goes if it lies in a run of ``window`` words that also starts in a
    document with a smaller ``doc_id``. Runs are judged on the input. ``window``
    must be ``first_length`` times a power of two. Null and short texts lose
    nothing; rows that repeat a ``doc_id`` count as one document.
    """
    lengths = [first_length]
    while lengths[-1] < window:
        lengths.append(lengths[-1] * 2)
    if lengths[-1] != window:
        raise ValueError("window must be first_length times a power of two")

    def describe(batches):
        for batch in batches:
            for words in word_chunks(batch.column("text")):
                first, low = representatives(words, window, first_length)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(words.row, len(words)), "n_words": words.counts(),
                    "all_sha256": [_digest(t) for t in joined_words(words)],
                    "hashes": pa.array(_per_document(words, first, low), pa.list_(pa.int64()))})

    texts = docs.select("doc_id", "text")
    described = land(texts.mapInArrow(describe, "doc_id long, n_words long, all_sha256 string, hashes array<long>"),
                     "windows")
    # of documents with equal words the first speaks for all; the others go whole
    classes = described.where(F.col("n_words") >= window).groupBy("all_sha256").agg(F.min("doc_id").alias("rep"))
    told = land(described.drop("hashes").join(classes, "all_sha256", "left"), "classes")
    speakers = told.where("doc_id = rep").select("doc_id").distinct()
    found = described.select("doc_id", "hashes").join(speakers, "doc_id", "left_semi")

    for length, longer in zip(lengths, [*lengths[1:], None], strict=True):
        repeated = _repeated(found)
        if longer is None:
            repeated = repeated.where("doc_id > first_doc")
        alive = repeated.groupBy("doc_id").agg(F.collect_set("hash").alias("alive"))
        texts = land(texts.select("doc_id", "text").join(alive, "doc_id"), "texts")
        if longer is None:
            break

        def extend(batches, length=length, longer=longer):
            for batch in batches:
                for words in word_chunks(batch.column("text")):
                    first, low = representatives(words, window, length)
                    bounds = np.searchsorted(first, words.docs)
                    _, longer_low = representatives(words, window, longer)
                    kept = [np.unique(longer_low[a:b][_member(low[a:b], batch, words.row + i)]).view(np.int64)
                            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": batch.column("doc_id").slice(words.row, len(words)),
                        "hashes": pa.array(kept, pa.list_(pa.int64()))})

        found = land(texts.mapInArrow(extend, "doc_id long, hashes array<long>"), "windows")

    def cut(batches):
        for batch in batches:
            for words in word_chunks(batch.column("text")):
                first, low = representatives(words, window, window)
                bounds = np.searchsorted(first, words.docs)
                cover = np.zeros(len(words.starts) + 1, np.int64)
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    hit = first[a:b][_member(low[a:b], batch, words.row + i)]
                    cover[hit] += 1
                    np.add.at(cover, hit + window, -1)
                keep = np.cumsum(cover)[:-1] == 0
                kept = joined_words(words, keep)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(words.row, len(words)),
                    "removed": words.counts() - np.diff(np.concatenate(([0], np.cumsum(keep)))[words.docs]),
                    "kept_text": [t.decode() for t in kept], "cut_sha256": [_digest(t) for t in kept]})

    cuts = texts.mapInArrow(cut, "doc_id long, removed long, kept_text string, cut_sha256 string").dropDuplicates(["doc_id"])
    copy = F.coalesce(F.col("doc_id") != F.col("rep"), F.lit(False))
    return told.join(cuts, "doc_id", "left").select(
        "doc_id", "n_words", F.when(copy, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
        F.when(copy, F.lit(_digest(b""))).otherwise(F.coalesce("cut_sha256", "all_sha256")).alias("kept_sha256"),
        F.when(copy, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text"))


def _member(values: np.ndarray, batch: pa.RecordBatch, row: int) -> np.ndarray:
    """Which hashes are in the row's list ``alive``."""
    alive = batch.column("alive")[row].values.to_numpy(zero_copy_only=False).view(np.uint64)
    return np.isin(values, alive)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Find what goes from all documents when repeated passages are removed."""
    return remove_repeated_passages(documents(spark, root)).drop("kept_text")
