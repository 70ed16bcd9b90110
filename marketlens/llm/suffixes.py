"""Find passages that documents share with a sparse suffix array.

Only suffixes that start at content-selected positions are kept: the smallest
hash of eight words among those in any stretch of fifty. Documents that share
fifty words choose the same positions inside them. The suffixes are sorted by
the words that follow, so of the other documents' suffixes the one that shares
most is the nearest on either side; matches are then extended to the left as
well. Sorting is spread over ranges, and the ends of neighbouring ranges are
compared afterwards. Places of a document with the same words around them are one
suffix: a document that repeats itself adds few.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import documents, land
from marketlens.llm.substring_dedup import representatives
from marketlens.llm.words import Words, gather, mix, span_hashes, word_chunks

PASSAGE = 50
SEED_WORDS = 8
SUFFIX = "doc_id long, positions array<int>, after binary, before binary"
MATCH = "edge int, doc_id long, positions array<int>, after binary, before binary, other long, left int, right int"


def _own(hashes: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes of the same document."""
    return mix(hashes.view(np.uint64) + mix(of.astype(np.uint64)))


def seeds(words: Words, passage: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, word and hash of each selected position, and of each other where a document holds the same words."""
    starts = words.window_starts(length)
    hashes = span_hashes(words.hashes(), starts, starts + length)
    of_word = np.repeat(np.arange(len(words)), words.counts())
    first, low = representatives(words, passage, length)
    keys = _own(hashes, of_word[starts])
    at = np.flatnonzero(np.isin(keys, np.unique(_own(low, of_word[first]))))
    return of_word[starts[at]], starts[at], hashes[at]


def _context(words: Words, at: np.ndarray, of: np.ndarray, size: int, step: int) -> np.ndarray:
    """Hashes of the ``size`` words from each position on (step 1) or before it
    (step -1), as one row each; 0 past the document's end."""
    hashes = (words.hashes() >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    index = at[:, None] + (np.arange(size) if step > 0 else -1 - np.arange(size))
    inside = (index >= words.docs[of][:, None]) & (index < words.docs[of + 1][:, None])
    return np.where(inside, hashes[np.clip(index, 0, max(len(hashes) - 1, 0))], 0).astype(">u4")


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the rows share from the start."""
    differ = (a != b) | (a == 0)
    return np.where(differ.any(1), differ.argmax(1), a.shape[1])


def joined_places(suffixes: pa.Table) -> pa.Table:
    """One row for the suffixes (``doc_id``, ``after``, ``before``, ``position``) of a
    document that have the same words around them, with all their ``positions``."""
    return (suffixes.group_by(["doc_id", "after", "before"], use_threads=False).aggregate([("position", "list")])
            .rename_columns({"position_list": "positions"}).select(["doc_id", "positions", "after", "before"]))


def compare_neighbours(passage: int, seed: int):
    """A task function over sorted suffixes: a row for each that shares a passage
    with the nearest one of another document on either side, and (with ``edge``)
    those at both ends up to the first of another document."""
    def compare(batches):
        task = TaskContext.get().partitionId() + 1
        held, done, opened = None, 0, False  # the last document's suffixes, after the one before them
        for batch in batches:
            batch = batch.select(["doc_id", "positions", "after", "before"])
            if not batch.num_rows:
                continue
            known = 0 if held is None else len(held)
            rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch]).combine_chunks()
            ids = rows.column("doc_id").to_numpy()
            after, before = (np.frombuffer(b"".join(rows.column(c).to_pylist()), ">u4").reshape(len(rows), -1)
                             for c in ("after", "before"))
            starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            ends = np.append(starts[1:], len(ids))
            previous, following = (np.repeat(x, ends - starts) for x in (starts - 1, ends))
            back = known + np.flatnonzero(previous[known:] >= 0)
            ahead = done + np.flatnonzero(following[done:] < len(ids))
            own, other = np.concatenate((back, ahead)), np.concatenate((previous[back], following[ahead]))
            right, left = _common(after[own], after[other]), _common(before[own], before[other])
            hit = (right >= seed) & (left + right >= passage)
            if hit.any():
                own, other, right, left = own[hit], other[hit], right[hit], left[hit]
                yield _rows(len(own), doc_id=ids[own], other=ids[other], left=left, right=right,
                            positions=rows.column("positions").take(pa.array(own)).to_pylist())
            if not opened and len(starts) > 1:
                yield _edge(rows.slice(0, ends[0] + 1), task)
                opened = True
            done = min(1, int(starts[-1]))
            held = rows.slice(int(starts[-1]) - done)
        if held is not None:
            yield _edge(held, task)

    return compare


def _rows(n: int, **columns) -> pa.RecordBatch:
    kinds = {"edge": pa.int32(), "doc_id": pa.int64(), "positions": pa.list_(pa.int32()), "after": pa.binary(), "before": pa.binary(),
             "other": pa.int64(), "left": pa.int32(), "right": pa.int32()}
    return pa.RecordBatch.from_arrays([pa.array(columns[k], t) if k in columns else pa.nulls(n, t) for k, t in kinds.items()],
                                      list(kinds))


def _edge(rows: pa.Table, task: int) -> pa.RecordBatch:
    return _rows(len(rows), edge=[task] * len(rows), **rows.to_pydict())


def shared_passages(docs: DataFrame, passage: int = PASSAGE, seed: int = SEED_WORDS) -> DataFrame:
    """Passages of ``passage`` words or more that rows of ``docs`` (``doc_id``,
    ``text``) share: ``doc_id``, ``first_word``, ``last_word`` (exclusive) and
    ``others``, documents found next to it. Overlapping finds are one passage.

    A passage that occurs again in a document is reported at each place.
    Null and short texts share nothing; an empty table gives an empty table.
    """
    def find(batches):
        for batch in batches:
            for words in word_chunks(batch.column("text")):
                of, _, hashes = seeds(words, passage, seed)
                once = np.sort(np.unique(_own(hashes, of), return_index=True)[1])
                of, hashes = of[once], hashes[once]
                bounds = np.searchsorted(of, np.arange(len(words) + 1))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(words.row, len(words)),
                    "seeds": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))})

    texts = docs.select("doc_id", "text")
    found = land(texts.mapInArrow(find, "doc_id long, seeds array<long>"), "seeds")
    single = found.select("doc_id", F.explode("seeds").alias("seed"))
    repeated = single.groupBy("seed").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi").select("seed")
    alive = single.join(repeated, "seed").groupBy("doc_id").agg(F.collect_set("seed").alias("alive"))

    def suffixes(batches):
        for batch in batches:
            for words in word_chunks(batch.column("text")):
                of, at, hashes = seeds(words, passage, seed)
                lists = batch.column("alive").slice(words.row, len(words))
                flat, sizes = gather(lists.values.to_numpy(), lists.offsets.to_numpy()[:-1], np.diff(lists.offsets.to_numpy()))
                keep = np.isin(_own(hashes, of), _own(flat, np.repeat(np.arange(len(words)), np.diff(sizes))))
                of, at = of[keep], at[keep]
                after, before = _context(words, at, of, passage, 1), _context(words, at, of, passage - seed, -1)
                yield from joined_places(pa.table({
                    "doc_id": batch.column("doc_id").to_numpy()[words.row + of],
                    "position": (at - words.docs[of]).astype(np.int32),
                    "after": pa.array([r.tobytes() for r in after], pa.binary()),
                    "before": pa.array([r.tobytes() for r in before], pa.binary())})).to_batches()

    rows = land(texts.join(alive, "doc_id").mapInArrow(suffixes, SUFFIX), "suffixes")
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compare = compare_neighbours(passage, seed)
    parts = []
    # sorted by what follows, and once more by what comes before: a neighbour
    # shares most on the side that is sorted first
    for order in (["after", "before", "doc_id"], ["before", "after", "doc_id"]):
        compared = land(rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order).mapInArrow(compare, MATCH),
                        "neighbours")
        # a few rows per range
        edges = compared.where("edge is not null").repartition(1).sortWithinPartitions("edge", *order)
        parts += [compared, edges.mapInArrow(compare, MATCH)]
    matches = (parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
               .where("edge is null and doc_id != other").select("doc_id", "other", "left", "right", F.explode("positions").alias("at"))
               .selectExpr("doc_id", "other", "at - left AS first", "at + right AS last").distinct())

    by_start = Window.partitionBy("doc_id").orderBy("first", "last", "other")
    reached = F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(reached.isNull() | (F.col("first") > reached), 1).otherwise(0)
    return (matches.withColumn("new", new).withColumn("passage", F.sum("new").over(by_start))
            .groupBy("doc_id", "passage").agg(F.min("first").alias("first_word"), F.max("last").alias("last_word"),
                                              F.array_sort(F.collect_set("other")).alias("others")).drop("passage"))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Find the passages that documents share."""
    return shared_passages(documents(spark, root))
