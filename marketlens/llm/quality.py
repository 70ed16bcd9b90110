"""Quality rules: text statistics and an n-gram perplexity band per language.

Each language has a modified Kneser-Ney model of four characters, counted over
all its texts. Documents that are far more or far less surprising than their
language's usual text are rejected.

The counts grow with the corpus, so they never leave the executors. Each
language's documents are dealt into blocks of bounded size. A block counts its
distinct n-grams and sends them, cut into ranges of their hashes, to be summed
over all blocks. The model is kept in the same ranges as sorted arrays, in which
every block's n-grams are looked up; what comes back are their probabilities.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import documents, land
from marketlens.llm.kneser_ney import model
from marketlens.llm.lm_scores import pack, unpack
from marketlens.llm.words import BYTE_VALUES, IS_SPACE, Words, line_ranges, mix, span_hashes, word_chunks

ORDER = 4
BLOCK_BYTES = 8 << 20
# The language of rows without one.
NO_LANGUAGE = "*"
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
# Surprise is told per letter, digit or non-ASCII character, so that symbols strewn between words add to it.
IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(0xC0, 256)]] = True
# A document is rejected when its log perplexity lies this many times the
# language's usual deviation (scaled median absolute deviation) from the median.
BAND_WIDTH = 5.0
# Letters after which a text's perplexity no longer gets steadier; the band is
# wider for shorter texts, whose perplexity varies more by chance.
STEADY_LETTERS = 1000
# What a language's own deviation is averaged with, as if from so many documents:
# a handful of them says little about how much texts of their language differ.
USUAL_DEVIATION, USUAL_DOCUMENTS = 0.2, 5
COUNTED = "language string, part long, block long, grams binary, times binary"


def characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each character of UTF-8 bytes starts, and the last 16 bits of its code point."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    sizes = np.diff(np.append(starts, len(data)))
    codes = (data[starts] & np.array([0, 0x7F, 0x1F, 0x0F, 0x07], np.uint8)[sizes]).astype(np.uint64)
    for i in range(1, 4):
        longer = np.flatnonzero(sizes > i)
        codes[longer] = codes[longer] << np.uint64(6) | (data[starts[longer] + i] & 0x3F)
    return starts, codes & np.uint64(0xFFFF)


@dataclass
class Ngrams:
    """The distinct n-grams of ``ORDER`` characters of some documents, by their hashes."""

    hashes: np.ndarray
    grams: np.ndarray    # their characters, 16 bits each
    times: np.ndarray    # how often each occurs
    place: np.ndarray    # which of them ends at each character
    bounds: np.ndarray   # document i has the characters bounds[i]:bounds[i + 1]


def ngrams(words: Words) -> Ngrams:
    """The n-gram that ends at each character. Each text follows zeros that mark its start."""
    starts, codes = characters(words.data)
    bounds = np.searchsorted(starts, words.bounds)
    at = np.arange(len(codes)) + (ORDER - 1) * (np.repeat(np.arange(len(words)), np.diff(bounds)) + 1)
    padded = np.zeros(len(codes) + (ORDER - 1) * len(words), np.uint64)
    padded[at] = codes
    gram = np.zeros(len(codes), np.uint64)
    for i in range(ORDER - 1, -1, -1):
        gram = gram << np.uint64(16) | padded[at - i]
    hashes, first, place, times = np.unique(mix(gram), return_index=True, return_inverse=True, return_counts=True)
    return Ngrams(hashes, gram[first], times, place.astype(np.int32), bounds)


def block_chunks(texts: pa.Table) -> list[tuple[Words, Ngrams]]:
    return [(words, ngrams(words)) for words in word_chunks(texts.column("text"))]


def count_block(texts: pa.Table) -> pa.Table:
    """Count a block's n-grams: a row per range of their hashes, in order."""
    chunks = [found for _, found in block_chunks(texts)]
    hashes, first, same = np.unique(np.concatenate([x.hashes for x in chunks]), return_index=True, return_inverse=True)
    grams = np.concatenate([x.grams for x in chunks])[first]
    times = np.bincount(same, np.concatenate([x.times for x in chunks]), len(hashes)).astype(np.uint32)
    ranges = np.uint64(texts.column("blocks")[0].as_py())
    part, first = np.unique(((hashes >> np.uint64(32)) * ranges) >> np.uint64(32), return_index=True)
    return pa.table({"language": pa.repeat(texts.column("language")[0], len(part)), "part": part.astype(np.int64),
                     "block": pa.repeat(texts.column("block")[0], len(part)),
                     "grams": pa.array([pack(x) for x in np.split(grams, first[1:])][:len(part)], pa.binary()),
                     "times": pa.array([pack(x) for x in np.split(times, first[1:])][:len(part)], pa.binary())})


def sum_range(counted: pa.Table) -> pa.Table:
    """The distinct n-grams of one range, and how often all blocks hold each."""
    grams, same = np.unique(unpack(counted.column("grams"), np.uint64), return_inverse=True)
    times = np.bincount(same, unpack(counted.column("times"), np.uint32)).astype(np.int64)
    return pa.table({"language": pa.repeat(counted.column("language")[0], len(grams)),
                     "part": pa.repeat(counted.column("part")[0], len(grams)), "gram": grams.view(np.int64), "n": times})


def look_up(counted: pa.Table, known: pa.Table) -> pa.Table:
    """Log probabilities of each block's n-grams of one range, in the block's order."""
    grams = known.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(grams)
    grams, logs = grams[order], np.log(known.column("share").to_numpy()[order]).astype(np.float32)
    found = [pack(logs[np.searchsorted(grams, np.frombuffer(zlib.decompress(x), np.uint64))])
             for x in counted.column("grams").to_pylist()]
    return pa.table({"language": counted.column("language"), "part": counted.column("part"), "block": counted.column("block"),
                     "logs": pa.array(found, pa.binary())})


def per_document(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set in each range between neighbouring bounds."""
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[bounds])


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which follow an equal one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_of = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_of[order[1:][same]] = any_of[order[:-1][same]] = True
    return any_of, later


def text_statistics(words: Words, window: int = 5) -> dict[str, np.ndarray]:
    """Per document: words, characters in words, symbols, repeated lines, and
    words inside windows that occur twice or more in the document."""
    data, bounds = words.data, words.bounds
    starts, ends = line_ranges(words)
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[worded], ends[worded]
    of = np.searchsorted(bounds, starts, side="right") - 1
    _, later = repeats(mix(span_hashes(data, starts, ends, BYTE_VALUES) + of.astype(np.uint64)))

    first = words.window_starts(window)
    of_word = np.repeat(np.arange(len(words)), words.counts())
    twice, _ = repeats(mix(span_hashes(words.hashes(), first, first + window) + of_word[first].astype(np.uint64)))
    cover = np.zeros(len(words.starts) + 1, np.int64)
    cover[first[twice]] += 1
    cover[first[twice] + window] -= 1
    return {
        "n_words": words.counts(),
        "word_chars": per_document(~IS_SPACE[data] & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": per_document(SYMBOLS[data], bounds),
        "n_dup_lines": np.bincount(of[later], minlength=len(words)),
        "n_repeat_words": per_document(np.cumsum(cover)[:-1] > 0, words.docs),
    }


SCORED = "doc_id long, language string, n_words long, word_chars long, n_symbols long, n_dup_lines long, " \
         "n_repeat_words long, n_letters long, log_perplexity double"


def score_block(texts: pa.Table, told: pa.Table) -> pa.Table:
    """Text statistics and log perplexity of a block's documents, from the log probabilities of its n-grams."""
    chunks = block_chunks(texts)
    hashes = np.unique(np.concatenate([found.hashes for _, found in chunks]))
    # a block without any character has no n-grams, and a side without rows no columns
    logs = unpack(told.sort_by("part").column("logs"), np.float32).astype(np.float64) if len(told) else np.zeros(0)
    scored = []
    for words, found in chunks:
        total = np.concatenate(([0.0], np.cumsum(logs[np.searchsorted(hashes, found.hashes)][found.place])))
        letters = per_document(IS_LETTER[words.data], words.bounds)
        mean = (total[found.bounds[:-1]] - total[found.bounds[1:]]) / np.maximum(letters, 1)
        part = texts.slice(words.row, len(words))
        scored.append(pa.table({"doc_id": part.column("doc_id"), "language": part.column("language"), **text_statistics(words),
                                "n_letters": letters, "log_perplexity": pa.array(mean, mask=np.diff(words.bounds) == 0)}))
    return pa.concat_tables(scored)


def score_documents(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Text statistics and log perplexity of every document under its
    language's model; null where a text is empty."""
    rows = docs.select("doc_id", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("language"), "text")
    size = F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    sizes = land(rows.groupBy("language").agg(F.floor(size / block_bytes + 1).alias("blocks")), "sizes")
    texts = (rows.join(sizes, "language").withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), "blocks"))
             .groupBy("language", "block"))
    counted = land(texts.applyInArrow(count_block, COUNTED), "counted")
    ranges = counted.groupBy("language", "part")
    grams = ranges.applyInArrow(sum_range, "language string, part long, gram long, n long")
    letters = {name: F.shiftrightunsigned("gram", 48 - 16 * i).bitwiseAND(0xFFFF).cast("int") for i, name in enumerate("abcd")}
    known = model(grams.withColumns(letters)).select("language", "part", "gram", "share")
    told = land(ranges.cogroup(known.groupBy("language", "part"))
                .applyInArrow(look_up, "language string, part long, block long, logs binary"), "told")
    return texts.cogroup(told.groupBy("language", "block")).applyInArrow(score_block, SCORED)


def quality_verdicts(docs: DataFrame, band_width: float = BAND_WIDTH) -> DataFrame:
    """Statistics and verdict of each row of ``docs`` (``doc_id``, ``lang``, ``text``).

    ``base_failed``: under ten words, or over a fifth of the words in repeated
    five-word windows. ``kept``: not so, and inside the perplexity band of its
    language. A null text has no words; rows without a language share a model.
    An empty table gives an empty table.
    """
    scored = land(score_documents(docs).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))), "quality")
    usual = scored.where(~F.col("base_failed"))
    # one row per language: landed, so that Spark knows its size when it plans the joins
    middle = land(usual.groupBy("language").agg(
        F.percentile_approx("log_perplexity", F.lit(0.5), F.lit(10000)).alias("middle"), F.count("log_perplexity").alias("n")), "middles")
    away = F.abs(F.col("log_perplexity") - F.col("middle")) / spread_factor()
    own = F.percentile_approx(away, F.lit(0.5), F.lit(10000)) * 1.4826
    bands = land(usual.join(middle, "language").groupBy("language", "middle", "n").agg(own.alias("own"))
                 .select("language", "middle", F.sqrt((F.col("n") * F.col("own") ** 2 + USUAL_DOCUMENTS * USUAL_DEVIATION ** 2)
                                                      / (F.col("n") + USUAL_DOCUMENTS)).alias("deviation")), "bands")
    far = F.coalesce(away > F.lit(band_width) * F.col("deviation"), F.lit(False))
    return (scored.join(bands, "language", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & ~far).alias("kept"), F.exp("log_perplexity").alias("perplexity"), "language"))


def spread_factor():
    """How much wider the band is for a text of this length."""
    return F.sqrt(F.greatest(F.lit(1.0), F.lit(float(STEADY_LETTERS)) / F.greatest("n_letters", F.lit(1))))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Apply the quality rules to all documents."""
    return quality_verdicts(documents(spark, root))
