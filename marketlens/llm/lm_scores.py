"""Score documents by cross-entropy difference between two language models.

A target model (documents known to be good) and a background model (all
documents) are word bigram models with one vocabulary, every word of the corpus,
the same size and the same smoothing. Their loss per word, target less background,
is low for documents that resemble the target more than they resemble everything.
A document's own words are left out of both models, so that being in the target
is no merit in itself.

The counts grow with the corpus, so they never leave the executors. Documents
are dealt into blocks of bounded size. A block counts its distinct n-grams and
sends them, cut into ranges of their hashes, to be summed over all blocks; what
comes back are the sums alone, in the order of the block's own n-grams.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import documents, land
from marketlens.llm.words import mix, word_chunks

BLOCK_BYTES = 8 << 20
SMOOTHING = 50.0
# Keys of the n-gram of no words, which counts all words, and of the start of a text.
EVERY_WORD, START = np.uint64(0), np.uint64(1)

COUNTED = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("grams", pa.binary()), ("in_all", pa.binary()),
                     ("in_target", pa.binary())])
SCORED = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("target_loss", pa.float64()), ("background_loss", pa.float64())])


def block_ngrams(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a block's documents the sorted distinct n-grams, how many words each
    document has, and three rows of places among the n-grams: those of each word,
    of what stands before it, and of both together."""
    chunks = list(word_chunks(texts.column("text")))
    sizes = np.concatenate([w.counts() for w in chunks])
    word = np.concatenate([w.hashes(lower=True) for w in chunks])
    before = np.roll(word, 1)
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = START
    before = mix(before + np.uint64(0x9E3779B97F4A7C15))
    found = [np.unique(keys, return_inverse=True) for keys in (word, before, mix(before * np.uint64(3) + word))]
    grams = np.concatenate((np.array([EVERY_WORD]), *(values for values, _ in found)))
    order = np.argsort(grams)
    place = np.empty(len(grams), np.int64)
    place[order] = np.arange(len(grams))
    first = np.cumsum([1, *(len(values) for values, _ in found)])
    return grams[order], sizes, np.stack([place[i + at] for i, (_, at) in zip(first, found)])


def pack(counts: np.ndarray) -> bytes:
    """Most counts are small, so that they take a fraction of their bytes."""
    return zlib.compress(counts.tobytes(), 1)


def unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(zlib.decompress(x) for x in column.to_pylist()), kind)


def count_block(ranges: int):
    """A function that counts how often a block's documents, and those of them
    among the target's, hold each n-gram: a row per range of n-gram hashes."""
    def count(texts: pa.Table, target: pa.Table) -> pa.Table:
        if not len(texts):  # a side without rows has no columns either
            return COUNTED.empty_table()
        wanted = set(target.column("target_id").to_pylist()) if len(target) else set()
        good = np.array([i in wanted for i in texts.column("doc_id").to_pylist()], bool)
        grams, sizes, places = block_ngrams(texts)
        in_all, in_target = (np.bincount(at.ravel(), minlength=len(grams)).astype(np.uint32)
                             for at in (places, places[:, np.repeat(good, sizes)]))
        in_all[0], in_target[0] = sizes.sum(), sizes[good].sum()
        part, first = np.unique(((grams >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32), return_index=True)
        block = texts.column("block")[0].as_py()
        short = np.split(grams.astype(np.uint32), first[1:])
        return pa.table([part.astype(np.int64), np.full(len(part), block), [x.tobytes() for x in short],
                         *([pack(x) for x in np.split(counts, first[1:])] for counts in (in_all, in_target))], schema=COUNTED)

    return count


def sum_range(counted: pa.Table) -> pa.Table:
    """For each block's n-grams of one range, their counts over all blocks."""
    grams = np.frombuffer(b"".join(counted.column("grams").to_pylist()), np.uint32)
    counts = [unpack(counted.column(c), np.uint32) for c in ("in_all", "in_target")]
    _, same = np.unique(grams, return_inverse=True)
    ends = np.cumsum([len(x) // 4 for x in counted.column("grams").to_pylist()])[:-1]
    sums = [np.split(np.bincount(same, c).astype(np.float32)[same], ends) for c in counts]
    return pa.table({"block": counted.column("block"), "part": counted.column("part"),
                     "in_all": pa.array([pack(x) for x in sums[0]], pa.binary()),
                     "in_target": pa.array([pack(x) for x in sums[1]], pa.binary())})


def word_losses(word: np.ndarray, before: np.ndarray, pair: np.ndarray, total: np.ndarray, usual: np.ndarray,
                smoothing: float = SMOOTHING) -> np.ndarray:
    """Negative log probability of each word after the one before it. Counts of
    pairs are smoothed towards those of words, and these towards ``usual``, the
    words' shares of the whole corpus."""
    alone = (word + smoothing * usual) / (total + smoothing)
    return -np.log((pair + smoothing * alone) / (before + smoothing))


def own_counts(places: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each word's n-grams, how often its own document holds them."""
    of = np.repeat(np.arange(len(sizes)), sizes) * (places.max(initial=0) + 1)
    own = np.empty_like(places)
    for row, at in enumerate(places):
        _, same, times = np.unique(of + at, return_inverse=True, return_counts=True)
        own[row] = times[same]
    return own


def score_block(texts: pa.Table, told: pa.Table) -> pa.Table:
    """Mean losses of the block's documents, from the counts of its n-grams and the ids of target documents."""
    if not len(texts):  # a side without rows has no columns either
        return SCORED.empty_table()
    wanted = set(told.column("target_id").drop_null().to_pylist())
    sums = told.filter(pc.is_valid(told.column("part"))).sort_by("part")
    in_all, in_target = (unpack(sums.column(c), np.float32).astype(np.float64) for c in ("in_all", "in_target"))
    _, sizes, places = block_ngrams(texts)
    usual = in_all[places[0]] / max(in_all[0], 1)
    own, words = own_counts(places, sizes), np.repeat(sizes, sizes)
    good = np.repeat(np.array([i in wanted for i in texts.column("doc_id").to_pylist()], bool), sizes)
    target, target_words = in_target[places] - own * good, in_target[0] - words * good
    # the background as if it had as many words as the target
    scale = target_words / np.maximum(in_all[0] - words, 1)
    ends, losses = np.concatenate(([0], np.cumsum(sizes))), {}
    for name, counts in (("target_loss", target), ("background_loss", (in_all[places] - own) * scale)):
        total = np.concatenate(([0.0], np.cumsum(word_losses(*counts, target_words, usual))))
        losses[name] = pa.array(np.diff(total[ends]) / np.maximum(sizes, 1), mask=sizes == 0)
    return pa.table({"doc_id": texts.column("doc_id"), "n_words": sizes, **losses})


def cross_entropy_difference(docs: DataFrame, target: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_words``, the
    mean loss per word under both models, and ``score``, their difference.

    ``target`` holds the ``doc_id`` of the target documents. Texts without words
    have null losses. Without any other target document both models know only the
    words' shares of the corpus, and the score is 0. Rows that repeat a document
    count as documents of their own. An empty table gives an empty table.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")
    texts = docs.select(block, "doc_id", "text").groupBy("block")
    wanted = target.select(block, F.col("doc_id").alias("target_id")).distinct()
    counted = texts.cogroup(wanted.groupBy("block")).applyInArrow(
        count_block(blocks), "part long, block long, grams binary, in_all binary, in_target binary")
    sums = land(counted.groupBy("part").applyInArrow(sum_range, "block long, part long, in_all binary, in_target binary"), "ngrams")
    told = sums.unionByName(wanted, allowMissingColumns=True)
    return (texts.cogroup(told.groupBy("block"))
            .applyInArrow(score_block, "doc_id long, n_words long, target_loss double, background_loss double")
            .withColumn("score", F.col("target_loss") - F.col("background_loss")))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents against those labelled good and not toxic."""
    good = spark.read.parquet(f"{root}/labels.parquet").where("quality = 1 and toxic = 0")
    return cross_entropy_difference(documents(spark, root), good)
