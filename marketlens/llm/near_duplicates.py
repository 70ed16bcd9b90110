"""Near-duplicate texts: a Jaccard join of word n-gram sets.

Each document's distinct n-grams are put in one order shared by all documents,
rare ones first. Two sets that are similar enough must share an n-gram among
their first few (the prefix), so only prefixes are joined. Length, position and
suffix filters then drop most pairs that can't reach the threshold, and the rest
are verified once on their whole sets.

Three things keep large groups from producing all their pairs. Documents with
equal sets are one class from the start. Each prefix n-gram first links its
documents to one leader, which joins most near copies at once. What is left to
compare afterwards are documents of different groups only: links inside a group
can't change it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import count_tables, documents, land
from marketlens.llm.words import Words, mix, span_hashes, word_chunks
from marketlens.operators.components import connected_components

# Slots of the frequency table that orders n-grams. N-grams share slots, which
# only blurs what counts as rare: any order shared by all sets gives all pairs.
FREQUENCY_BITS = 22
# 64-bit words of the signature that goes along with every n-gram. Its 1024 bins tell
# sets of up to some thousand n-grams apart; the sketches do so for larger ones.
SIGNATURE_WORDS = 16


def ngram_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams and the document of each; a document with fewer
    words than ``size`` has its whole sequence as its one n-gram."""
    counts = words.counts()
    first = words.window_starts(size)
    short = np.flatnonzero((counts > 0) & (counts < size))
    first = np.concatenate((first, words.docs[short]))
    last = np.concatenate((first[:len(first) - len(short)] + size, words.docs[short + 1]))
    order = np.argsort(first, kind="stable")
    first, last = first[order], last[order]
    return span_hashes(words.hashes(lower=True), first, last), np.searchsorted(words.docs, first, side="right") - 1


def sets_of(words: Words, size: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each document."""
    hashes, of = ngram_hashes(words, size)
    bounds = np.searchsorted(of, np.arange(len(words) + 1))
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def parities(grams: np.ndarray) -> np.ndarray:
    """Whether the number of n-grams in each hash bin is odd, as packed bits.
    There are at least as many bins as n-grams, and always a power of two."""
    bins = max(64 * SIGNATURE_WORDS, 1 << (len(grams) - 1).bit_length()) if len(grams) else 64 * SIGNATURE_WORDS
    odd = np.bincount((grams & np.uint64(bins - 1)).astype(np.int64), minlength=bins) & 1
    return np.packbits(odd.astype(np.uint8))


def folded(sketch: np.ndarray, size: int) -> np.ndarray:
    """The parities of the same set in fewer bins, ``size`` bytes of them."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, size), axis=0)


@dataclass(frozen=True)
class Similarity:
    """Linked when ``100 * intersection >= percent * union``."""

    percent: int = 80
    size: int = 5

    def prefix(self, n: int) -> int:
        """How many of a set's first n-grams must hold one of any partner's."""
        return n - -(-self.percent * n // 100) + 1 if n else 0

    def overlap(self, a: Column, b: Column) -> Column:
        """The smallest intersection that links sets of these sizes."""
        return F.ceil((F.lit(self.percent) * (a + b)) / F.lit(100.0 + self.percent) - F.lit(1e-9))


def prefixes(docs: DataFrame, rule: Similarity) -> DataFrame:
    """Per document: size of its set, two hashes that name the set, its first
    n-grams in rare-first order, and a signature and a sketch for the suffix
    filters: short enough to go along with every n-gram, and as long as the set needs."""
    spark = docs.sparkSession
    shift = np.uint64(64 - FREQUENCY_BITS)

    def slots(batch):
        for words in word_chunks(batch.column("text")):
            yield "ngrams", (ngram_hashes(words, rule.size)[0] >> shift).astype(np.int64)

    counted = count_tables(docs.select("text"), slots, 1 << FREQUENCY_BITS).get("ngrams", np.zeros(1 << FREQUENCY_BITS))
    frequency = spark.sparkContext.broadcast(np.minimum(counted, 2**32 - 1).astype(np.uint32))

    def describe(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            for words in word_chunks(batch.column("text")):
                rows = {"n": [], "set_a": [], "set_b": [], "prefix": [], "signature": [], "sketch": []}
                for grams in sets_of(words, rule.size):
                    often = frequency.value[(grams >> shift).astype(np.int64)]
                    first = np.argsort(often, kind="stable")[:rule.prefix(len(grams))]
                    sketch = parities(grams)
                    rows["n"].append(len(grams))
                    rows["set_a"].append(int(grams.sum(dtype=np.uint64).view(np.int64)))
                    rows["set_b"].append(int(mix(grams ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64).view(np.int64)))
                    rows["prefix"].append(grams[first].view(np.int64))
                    rows["signature"].append(folded(sketch, 8 * SIGNATURE_WORDS).view(np.int64))
                    rows["sketch"].append(sketch.tobytes())
                yield pa.RecordBatch.from_pydict({"doc_id": ids.slice(words.row, len(words)), **rows}, schema=pa.schema([
                    ("doc_id", pa.int64()), ("n", pa.int32()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                    ("prefix", pa.list_(pa.int64())), ("signature", pa.list_(pa.int64())),
                    ("sketch", pa.binary())]))

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n int, set_a long, set_b long, prefix array<long>, signature array<long>, sketch binary")


def _may_link(a: str, b: str, rule: Similarity, first: bool = False) -> Column:
    """Length and positional filters for rows of two sets that share an n-gram
    at 0-based positions ``pos``: what follows must still hold the overlap. With
    ``first``, only rows pass that could be the first n-gram the two share. Any two
    similar sets have such a row, so this loses no pair but most of its repeats."""
    n_a, n_b, p_a, p_b = (F.col(f"{side}.{name}") for name in ("n", "pos") for side in (a, b))
    before = F.lit(0) if first else F.least(p_a, p_b)
    return ((F.lit(100) * F.least(n_a, n_b) >= F.lit(rule.percent) * F.greatest(n_a, n_b))
            & (before + F.least(n_a - p_a, n_b - p_b) >= rule.overlap(n_a, n_b)))


def _same_suffix(rule: Similarity) -> Column:
    """Suffix filter: hash ranges in which one set holds an odd number of
    n-grams and the other an even one each hold a difference."""
    differing = sum((F.bit_count(F.col("a.signature")[i].bitwiseXOR(F.col("b.signature")[i]))
                     for i in range(SIGNATURE_WORDS)), F.lit(0))
    n_a, n_b = F.col("a.n"), F.col("b.n")
    return differing <= n_a + n_b - F.lit(2) * rule.overlap(n_a, n_b)


def _sketches_allow(rule: Similarity):
    """A task function that keeps the pairs whose sketches differ in no more
    bins than two similar sets of these sizes can."""
    def allow(batches):
        for batch in batches:
            keep = []
            for n, left, right in zip(batch.column("n").to_pylist(), batch.column("left"), batch.column("right"), strict=True):
                x, y = np.frombuffer(left.as_buffer(), np.uint8), np.frombuffer(right.as_buffer(), np.uint8)
                size = min(len(x), len(y))
                differing = int(np.unpackbits(folded(x, size) ^ folded(y, size)).sum())
                keep.append(differing <= n + 2 * (-rule.percent * n // (100 + rule.percent)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return allow


def verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, rule: Similarity) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar enough."""
    sides = classes.select("rep", "n", "signature")
    near = (pairs.distinct().alias("p").join(sides.alias("a"), F.col("p.a") == F.col("a.rep"))
            .join(sides.alias("b"), F.col("p.b") == F.col("b.rep")).where(_same_suffix(rule))
            .select("p.a", "p.b", (F.col("a.n") + F.col("b.n")).alias("n")))
    # whole sets are large, so the sketches rule out what they can first
    close = land(near.join(classes.select(F.col("rep").alias("a"), F.col("sketch").alias("left")), "a")
                 .join(classes.select(F.col("rep").alias("b"), F.col("sketch").alias("right")), "b")
                 .select("a", "b", "n", "left", "right").mapInArrow(_sketches_allow(rule), "a long, b long"), "pairs")
    wanted = close.select(F.col("a").alias("doc_id")).union(close.select("b")).distinct()

    def sets(batches):
        for batch in batches:
            for words in word_chunks(batch.column("text")):
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("doc_id").slice(words.row, len(words)),
                    "grams": pa.array([s.tobytes() for s in sets_of(words, rule.size)], pa.binary())})

    # rows that repeat a doc_id and its text would repeat pairs, not change them
    grams = land(docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(sets, "id long, grams binary"), "sets")

    def similar(batches):
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                x, y = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                both = np.concatenate((x, y))
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= rule.percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (close.join(grams.select(F.col("id").alias("a"), F.col("grams").alias("left")), "a")
            .join(grams.select(F.col("id").alias("b"), F.col("grams").alias("right")), "b")
            .select("a", "b", "left", "right").mapInArrow(similar, "a long, b long"))


def _groups(links: DataFrame) -> DataFrame:
    """``rep`` and the smallest one it is linked with, over any number of links."""
    ends = links.select(F.col("b").alias("rep"), "a").union(links.select("a", "a"))
    return connected_components(ends, "rep", "a")


def near_duplicate_groups(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that links reach from it.

    Texts without words (or null) have an empty set and link with nothing. An
    empty table gives an empty table.
    """
    described = land(prefixes(docs, rule), "prefixes")
    classes = land(described.where("n > 0").groupBy("set_a", "set_b", "n")
                   .agg(F.min("doc_id").alias("rep"), F.any_value("prefix").alias("prefix"),
                        F.any_value("signature").alias("signature"), F.any_value("sketch").alias("sketch")), "classes")
    entries = classes.select("rep", "n", F.posexplode("prefix").alias("pos", "gram"))
    # most n-grams occur once; only the others need more than a count
    common = entries.groupBy("gram").count().where("count > 1").select("gram")
    shared = land(entries.join(common, "gram"), "shared")
    leaders = shared.groupBy("gram").agg(F.min_by("rep", "pos").alias("leader"), F.min("pos").alias("leader_pos"),
                                         F.min_by("n", "pos").alias("leader_n"))

    a = shared.join(leaders, "gram").select(F.struct(F.col("leader").alias("rep"), F.col("leader_n").alias("n"),
                               F.col("leader_pos").alias("pos")).alias("a"), F.struct("rep", "n", "pos").alias("b"))
    stars = a.where((F.col("a.rep") != F.col("b.rep")) & _may_link("a", "b", rule)).select(
        F.least("a.rep", "b.rep").alias("a"), F.greatest("a.rep", "b.rep").alias("b"))
    links = land(verified(stars, classes, docs, rule), "links")
    groups = _groups(links)

    grouped = (shared.select("gram", "rep", "n", "pos")
               .join(groups, "rep", "left").withColumn("component", F.coalesce("component", "rep")))
    grouped = land(grouped, "grouped")
    mixed = (grouped.groupBy("gram").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
             .where("lo < hi").select("gram"))
    open_entries = land(grouped.join(mixed, "gram", "left_semi").join(classes.select("rep", "signature"), "rep"), "open")
    across = (open_entries.alias("a").join(open_entries.alias("b"), (F.col("a.gram") == F.col("b.gram"))
              & (F.col("a.component") != F.col("b.component")) & (F.col("a.rep") < F.col("b.rep"))
              & _may_link("a", "b", rule, first=True) & _same_suffix(rule))
              .select(F.col("a.rep").alias("a"), F.col("b.rep").alias("b")))
    more = land(verified(across, classes, docs, rule), "links")
    components = groups if more.isEmpty() else _groups(links.unionByName(more))

    named = (classes.select("set_a", "set_b", "n", "rep").join(components, "rep", "left")
             .select("set_a", "set_b", "n", F.coalesce("component", "rep").alias("component")))
    return (described.select("doc_id", "n", "set_a", "set_b").join(named, ["set_a", "set_b", "n"], "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("component", "doc_id").alias("component_id")))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents that share at least 80 % of their five-word n-grams."""
    return near_duplicate_groups(documents(spark, root))
