"""Find passages that repeat the same words over and over.

A run is a stretch of words that equals itself moved on by its period, as when a
template or a looping generator writes one phrase again and again. Runs come from
a dictionary of basic factors: every stretch of 1, 2, 4, 8, ... words gets a
number such that equal stretches have equal numbers, each length's from the pairs
of numbers of the length before.

Where a factor comes back after no more words than it holds, the distance is the
period of everything between. Neighbouring factors that come back at the same
distance form one progression, and the first and the last of them reach the ends
of the run. Each period belongs to one length only (the first that is no shorter),
so no run is found twice. Only factors that occur again in their document go on to
the next length, which in prose leaves very few after 8 words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import Words, joined_words, word_chunks

LEAST_WORDS = 24
LEAST_PERIODS = 3


def find_runs(words: Words, least_words: int, least_periods: int) -> np.ndarray:
    """Rows of (first word, number of words, period), by first word then period;
    words are numbered over all documents of ``words``."""
    doc = np.repeat(np.arange(len(words)), words.counts())
    at = np.arange(len(doc))
    names = np.unique(words.hashes(), return_inverse=True)[1]
    found, size = [np.zeros((0, 3), np.int64)], 1
    while len(at):
        # ``at``: where factors of ``size`` words begin; ``names``: their numbers
        order = np.argsort(names, kind="stable")
        here, after = at[order[:-1]], at[order[1:]]
        again = (names[order[:-1]] == names[order[1:]]) & (doc[here] == doc[after])
        near = again & (after - here > size // 2) & (after - here <= size)
        first, step = here[near], (after - here)[near]
        by_place = np.argsort(first)
        first, step = first[by_place], step[by_place]
        breaks = np.flatnonzero((np.diff(first) != 1) | (np.diff(step) != 0)) + 1
        if len(first):
            starts, ends = np.concatenate(([0], breaks)), np.concatenate((breaks, [len(first)])) - 1
            found.append(np.stack((first[starts], first[ends] - first[starts] + step[starts] + size, step[starts]), 1))

        repeated = np.zeros(len(at), bool)
        repeated[order[:-1][again]] = True
        repeated[order[1:][again]] = True
        numbers = np.full(len(doc) + size, -1)
        numbers[at[repeated]] = names[repeated]
        at = at[repeated]
        at = at[numbers[at + size] >= 0]
        at = at[doc[at] == doc[at + size]]
        names = np.unique(numbers[at] * len(doc) + numbers[at + size], return_inverse=True)[1]
        size *= 2
    runs = np.concatenate(found)
    runs = runs[(runs[:, 1] >= least_words) & (runs[:, 1] >= least_periods * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``runs`` (first word
    from 0, number of words and smallest period of each run, by first word then
    period) and ``collapsed``, the words without the repeats, joined by one space.

    A run has at least ``least_words`` words and ``least_periods`` periods (3 or
    more). Null counts as a text without words; rows that repeat or lack a
    ``doc_id`` are handled each for itself; an empty table gives an empty one.
    """
    if least_periods < 3:
        raise ValueError("runs of fewer than three periods are not searched")
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches):
        for batch in batches:
            for words in word_chunks(batch.column("text")):
                runs = find_runs(words, least_words, least_periods)
                repeats = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
                np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
                kept = joined_words(words, np.cumsum(repeats)[:-1] == 0)
                bounds = np.searchsorted(runs[:, 0], words.docs)
                of = np.searchsorted(words.docs, runs[:, 0], side="right") - 1
                columns = (runs[:, 0] - words.docs[of], runs[:, 1], runs[:, 2])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(words.row, len(words)),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                             pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(run_type))),
                    pa.array([t.decode() for t in kept], pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_summary(found: DataFrame) -> DataFrame:
    """One line per document of ``collapse_runs``: the number of runs, the run with
    most periods (of equals the first, then the shortest period; nulls without
    runs), and digests of all runs and of the collapsed text."""
    def more_periods(a, b):
        longer = b.length * a.period - a.length * b.period
        return (F.when(longer != 0, F.signum(longer)).when(a.start != b.start, F.signum(a.start - b.start))
                .otherwise(F.signum(a.period - b.period)).cast("int"))

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    top = F.get(F.array_sort("runs", more_periods), F.lit(0))
    return found.select("doc_id", "runs", "collapsed", top.alias("top")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
