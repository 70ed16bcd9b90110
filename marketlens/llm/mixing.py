"""Mix sources to target weights by Sainte-Laguë apportionment.

Every source's text is a ring of words: its documents in a seeded order, spread
over shards of bounded size, and each shard cut into blocks of equal length. The
smallest target holds several blocks, so that every source gets some. The
blocks of the whole mix go to sources by highest quotients, then each source's
blocks go to its shards the same way, which gives whole numbers that sum up
exactly. A shard that gets more blocks than it has repeats all of its words; the
rest is a run of blocks from a seeded place.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import documents, land
from marketlens.llm.words import split_words, text_buffer, word_chunks

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 128      # at most
LEAST_BLOCKS = 8       # of a source's target, where it has as many words
SHARD_WORDS = 200_000


def apportion(parties: DataFrame, group: Sequence[str], party: Sequence[str], votes: str, seats: str) -> DataFrame:
    """``parties`` with ``blocks``: each group's ``seats`` shared out by the
    highest quotients ``votes / (2 k + 1)``. Ties follow ``party``.

    A divisor that can't give away too much settles nearly all seats at once.
    Only the quotients between it and one that surely gives enough are ranked,
    about one per party. Without votes nobody gets a seat.
    """
    whole = Window.partitionBy(*group, F.lit(0))
    share = F.col(votes) / F.nullif(F.sum(votes).over(whole), F.lit(0))
    half = F.count(F.lit(1)).over(whole) / 2

    def rounded(total: Column) -> Column:
        return F.coalesce(F.floor(share * F.greatest(total, F.lit(0.0)) + 0.5), F.lit(0)).cast("long")

    sure = (parties.withColumn("_least", F.when(F.col(seats) > half, rounded(F.col(seats) - half)).otherwise(F.lit(0)))
            .withColumn("_most", rounded(F.col(seats) + half + F.lit(1e-6)))
            .withColumn("_open", F.col(seats) - F.sum("_least").over(whole)))
    quotients = (sure.where("_most > _least")
                 .withColumn("_seat", F.explode(F.expr("sequence(_least, _most - 1)")))
                 .select(*group, *party, "_open", (F.col(votes) / (F.col("_seat") + 0.5)).alias("_quotient")))
    place = F.row_number().over(whole.orderBy(F.desc("_quotient"), *party))
    won = (quotients.withColumn("_place", place).where("_place <= _open")
           .groupBy(*group, *party).agg(F.count(F.lit(1)).alias("_won")))
    return (sure.join(won, [*group, *party], "left")
            .withColumn("blocks", F.col("_least") + F.coalesce("_won", F.lit(0))).drop("_least", "_most", "_open", "_won"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sizes`` (one row per ``source``, with ``source_size``) with ``number``
    and ``target``. Sources in code-point order (null last) take ``weights`` in
    turn and share ``share`` times all words; no target exceeds ``most`` times
    its source, and what is over goes to the others by weight."""
    every = Window.partitionBy(F.lit(0))
    full = F.col("source_size") * F.lit(float(most))
    ranked = (sizes.withColumn("number", F.row_number().over(every.orderBy(F.asc_nulls_last("source"))))
              .withColumn("weight", F.array(*map(F.lit, weights))[(F.col("number") - 1) % len(weights)])
              .withColumn("_full", full).withColumn("_level", full / F.col("weight")))
    # words per weight: the level at which capped and uncapped sources use up all that is shared
    upto = every.orderBy("_level", "number").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("_full").over(upto), F.lit(0.0))
    weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0))
    levels = ranked.withColumn("_even", left / weight)
    level = F.max(F.when(F.col("_even") <= F.col("_level"), F.col("_even"))).over(every)
    return (levels.withColumn("target", F.coalesce(F.least("_full", level * F.col("weight")), F.col("_full")))
            .select("source", "source_size", "number", "target"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS,
             block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 17) -> DataFrame:
    """What the mix takes of each row of ``docs`` (``doc_id``, ``source``,
    ``text``): ``doc_id``, ``source``, ``size`` in words, ``source_size``,
    ``target``, ``passes`` (times it is taken whole), ``spans`` (word ranges
    ``from``-``to`` taken once more) and ``taken``.

    The same rows and seed give the same plan. Texts without words are taken
    zero times over; an empty table gives an empty table.
    """
    return _keyed_plan(docs, weights, share, most, block_words, shard_words, seed).drop("key")


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def _keyed_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS,
                block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 17) -> DataFrame:
    """``plan_mix`` with ``key``, which also tells texts apart that share a ``doc_id``."""
    def count(batches):
        for batch in batches:
            for words in word_chunks(batch.column("text")):
                part = batch.slice(words.row, len(words))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "source": part.column("source"),
                                                  "size": words.counts(), "key": part.column("key")})

    sized = land(docs.select("doc_id", "source", "text", _key().alias("key"))
                 .mapInArrow(count, "doc_id long, source string, size long, key long"), "sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    every = Window.partitionBy(F.lit(0))
    least = F.min(F.when(F.col("target") > 0, F.col("target"))).over(every)
    block = F.greatest(F.least(F.floor(least / LEAST_BLOCKS), F.lit(block_words)), F.lit(1))
    sources = sources.withColumn("_block", block).withColumn("_seats", F.round(F.sum("target").over(every) / F.col("_block")).cast("long"))
    sources = land(apportion(sources, [], ["number"], "target", "_seats").drop("_seats")
                   .withColumnRenamed("blocks", "_seats").withColumnRenamed("source", "_source"), "sources")

    shards = F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))
    placed = (sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), shards)))
    quotas = apportion(placed.groupBy("number", "shard").agg(F.sum("size").alias("words"), F.first("_seats").alias("_seats"),
                                                                  F.first("_block").alias("_block")),
                       ["number"], ["shard"], "words", "_seats").drop("_seats")
    own = F.greatest(F.round(F.col("words") / F.col("_block")), F.lit(1)).cast("long")
    quotas = (quotas.withColumn("_own", own).withColumn("blocks", F.least("blocks", F.col("_own") * most))
              .withColumn("passes", F.floor(F.col("blocks") / F.col("_own")))
              .withColumn("_first", F.pmod(F.xxhash64(F.lit(seed), "number", "shard"), F.col("_own")))
              .withColumn("_lo", F.expr("_first * words div _own"))
              .withColumn("_hi", F.expr("(_first + blocks % _own) * words div _own")))

    ring = (Window.partitionBy("number", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size", "key")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    laid = placed.withColumn("_end", F.sum("size").over(ring)).drop("_seats", "_block").join(quotas, ["number", "shard"])
    begin = F.col("_end") - F.col("size")

    def part(turn: Column) -> Column:  # of this document, in the run of blocks or in what runs past the ring's end
        lo, hi = F.greatest(F.col("_lo") - turn, begin), F.least(F.col("_hi") - turn, F.col("_end"))
        return F.struct((lo - begin).alias("from"), (hi - begin).alias("to"))

    spans = F.filter(F.array(part(F.lit(0)), part(F.col("words"))), lambda s: s["from"] < s["to"])
    extra = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["to"] - s["from"])
    return (laid.withColumn("spans", spans).withColumn("taken", F.col("passes") * F.col("size") + extra)
            .select("doc_id", "source", "size", "source_size", "target", "passes", "spans", "taken", "key"))


def _cut_words(text: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
    """The part of each text from word ``first`` to before word ``last``; all of it where they are null."""
    data, bounds = text_buffer(text)
    out = text.to_pylist()
    for i, (a, b) in enumerate(zip(first.to_pylist(), last.to_pylist(), strict=True)):
        if a is not None:
            own = data[bounds[i]:bounds[i + 1]]
            words = split_words(own, bounds[i:i + 2] - bounds[i])
            out[i] = own[words.starts[a]:words.ends[b - 1]].tobytes().decode()
    return pa.array(out, text.type)


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each time a document is
    taken whole and for each part of it taken once more.

    Texts that share a ``doc_id``, or have none, are documents of their own. Rows
    that repeat both are taken each for itself, with the other columns of one of them.
    """
    whole = F.array_repeat(F.lit(None).cast("struct<from: bigint, to: bigint>"), F.col("passes").cast("int"))
    parts = _keyed_plan(docs, **options).select(F.col("key").alias("_key"), F.explode(F.concat(whole, "spans")).alias("_part"))
    taken = docs.withColumn("_key", _key()).dropDuplicates(["_key"]).join(parts, "_key")
    cut = F.arrow_udf(_cut_words, "string")
    return taken.withColumn("text", cut("text", F.col("_part.from"), F.col("_part.to"))).select(*docs.columns)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Plan the mix of all documents."""
    return plan_mix(documents(spark, root)).select("doc_id", "size", "source_size", "target", "taken", "source", "passes", "spans")
