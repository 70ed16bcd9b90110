"""Mine phrases whose words belong together, per language.

Every word starts one window: itself and the words that follow it in its clause,
up to the longest phrase, padded where the clause ends. Only these longest windows
are counted; the counts of all windows that begin alike are added up, one word
shorter at a time, which gives how often each shorter phrase occurs. Single words are counted before, to know
the frequent ones.

A phrase is no more frequent than its rarest word. So a window ends before a word
that is too rare to be part of any phrase, and the others go as small numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import documents, land
from marketlens.llm.word_blocks import dictionary, unpack, word_blocks
from marketlens.operators.ranking import global_row_number, top_k_per_group

LONGEST = 4
LEAST = 30
ABSORB_PERCENT = 80
TOP = 2000
SCALE = 2_000_000
CHUNK_WORDS = 1 << 19
# A clause ends at any of these; spaces and tabs part its words.
BREAKS = r".,;:!?\n-\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def phrase_windows(blocks: DataFrame, numbers: DataFrame, longest: int) -> DataFrame:
    """The windows of two words or more in ``blocks``: ``w1``, ``w2``, ... are the
    numbers of a word and of those after it, 0 from the first that has none
    (``numbers``: ``block``, ``code``, ``number``) or lies past the end of the clause."""
    names = [f"w{i + 1}" for i in range(longest)]
    out = pa.schema([(name, pa.int32()) for name in names])

    def windows(block: pa.Table, known: pa.Table) -> pa.Table:
        codes = unpack(block.column("codes")[0].as_py())
        number = np.zeros(int(codes.max(initial=0)) + 1, np.int32)
        number[known.column("code").to_numpy()] = known.column("number").to_numpy()
        ends = np.concatenate(([0], np.cumsum(block.column("sizes")[0].values.to_numpy())))
        done, i = [], 0
        while i + 1 < len(ends):  # some documents at a time
            j = min(len(ends) - 1, max(i + 1, int(np.searchsorted(ends, ends[i] + CHUNK_WORDS, side="right")) - 1))
            row = number[codes[ends[i]:ends[j]]]
            left = np.repeat(ends[i + 1:j + 1] - ends[i], np.diff(ends[i:j + 1])) - np.arange(len(row))  # words to the document's end
            columns = [row]
            for k in range(1, longest):
                following = np.append(row[k:], np.zeros(min(k, len(row)), np.int32))
                columns.append(np.where((columns[-1] > 0) & (left > k), following, 0))
            more = columns[1] > 0
            done.append(pa.RecordBatch.from_arrays([pa.array(c[more]) for c in columns], schema=out))
            i = j
        return pa.Table.from_batches(done, out)

    return (blocks.select("block", "codes", "sizes").groupBy("block").cogroup(numbers.groupBy("block"))
            .applyInArrow(windows, ", ".join(f"{name} int" for name in out.names)))


def phrase_counts(windows: DataFrame, least: int) -> DataFrame:
    """``grams`` and ``f``, how often those words follow one another, for two words
    or more, where that is ``least`` times or more."""
    names = windows.columns
    counts = land(windows.groupBy(*names).agg(F.count(F.lit(1)).alias("f")), "windows")
    found = counts.where(F.col("f") >= least)
    for size in range(len(names) - 1, 1, -1):
        counts = land(counts.groupBy(*names[:size]).agg(F.sum("f").alias("f")), "shorter-windows")
        found = found.unionByName(counts.where(F.col("f") >= least), allowMissingColumns=True)
    # a shorter phrase has no last columns, padding is 0
    return found.select(F.array_compact(F.array(*names)).alias("grams"), "f").where(~F.array_contains("grams", 0))


def scored(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more with the cut that scores lowest: ``a`` (their
    own count), ``l`` and ``r`` (those of the parts) and ``score``, in whole numbers."""
    whole = phrases.where(F.size("grams") > 1)
    cuts = whole.select("grams", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("grams") - 1)).alias("k"))
    parts = (cuts.withColumn("left", F.slice("grams", F.lit(1), F.col("k")))
             .withColumn("right", F.slice("grams", F.col("k") + 1, F.size("grams") - F.col("k"))))
    for side, name in (("left", "l"), ("right", "r")):
        parts = parts.join(phrases.select(F.col("grams").alias(side), F.col("f").alias(name)), side)
    score = F.expr(f"(CAST({SCALE} AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0))) div (l + r)")
    best = parts.withColumn("score", score).groupBy("grams").agg(
        F.first("a").alias("a"), F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut"))
    return best.select("grams", "a", "cut.*")


def absorbed(phrases: DataFrame, percent: int) -> DataFrame:
    """``grams`` of phrases that mostly occur inside one longer phrase."""
    sizes = F.sequence(F.lit(2), F.size("grams") - 1)
    inner = F.flatten(F.transform(sizes, lambda n: F.transform(
        F.sequence(F.lit(1), F.size("grams") - n + 1), lambda i: F.slice("grams", i, n))))
    most = (phrases.where(F.size("grams") > 2).select(F.explode(inner).alias("grams"), "f")
            .groupBy("grams").agg(F.max("f").alias("longer")))
    return phrases.join(most, "grams").where(F.lit(100) * F.col("longer") >= F.lit(percent) * F.col("f")).select("grams")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, longest: int = LONGEST,
                 absorb_percent: int = ABSORB_PERCENT) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language in ``docs``
    (``text``, ``lang``): ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``
    (the language's words) and ``score``.

    A phrase occurs ``least`` times or more. Its score compares that with how often
    its two parts occur, cut where this is lowest. One that is found inside a longer
    phrase ``absorb_percent`` of the time goes. Null texts count as empty, a null
    language as ``und``; each row counts, whatever its other columns hold. An empty
    table gives an empty one.
    """
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(rf"[{BREAKS}]|[^ \t{BREAKS}]++"), F.lit(0))
    blocks = word_blocks(docs.select(F.lit(None).cast("long").alias("doc_id"), F.coalesce("lang", F.lit("und")).alias("part"),
                                     words.alias("words")))
    entries = (dictionary(blocks).where(~F.col("word").rlike(f"^[{BREAKS}]")).withColumnRenamed("part", "lang")
               .withColumn("word", F.translate("word", UPPER, LOWER)))
    total = entries.groupBy("lang").agg(F.sum("times").alias("n"))
    frequent = entries.groupBy("lang", "word").agg(F.sum("times").alias("f")).where(F.col("f") >= least)
    # equal words of two languages have numbers of their own
    known = land(global_row_number(frequent, [], [F.desc("f"), "lang", "word"], "number")
                 .select("lang", "word", F.col("number").cast("int").alias("number"), "f"), "phrase-words")
    numbers = land(entries.join(known, ["lang", "word"]).select("block", "code", "number"), "word-numbers")

    phrases = land(phrase_counts(phrase_windows(blocks, numbers, longest), least)
                   .unionByName(known.select(F.array("number").alias("grams"), "f")), "phrases")
    kept = scored(phrases).join(absorbed(phrases, absorb_percent), "grams", "left_anti")
    named = (kept.select("grams", F.posexplode("grams").alias("pos", "number")).join(known.drop("f"), "number")
             .groupBy("grams").agg(F.any_value("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("words"))
             .select("grams", "lang", F.array_join("words.word", " ").alias("phrase")))
    ranked = top_k_per_group(kept.join(named, "grams"), ["lang"], [F.desc("score"), F.desc("a"), "phrase"], top)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of all documents."""
    return collocations(documents(spark, root))
