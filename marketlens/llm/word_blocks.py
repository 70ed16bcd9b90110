"""Texts as numbers into small dictionaries, so that words move once per block.

A block holds some thousand consecutive documents of one part (a language, or
everything). Its distinct words form a dictionary, most frequent first, and its
texts become numbers into it. Whatever has to be looked up or counted over the
whole corpus then moves one row per distinct word of a block instead of one per
occurrence. Blocks are written bucketed by their id, so that answers come back
to them without moving the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import delete_on_exit
from marketlens.session import fresh_dir
from marketlens.sinks.storage import write_bucketed

BLOCK_BYTES = 32 << 20


def _collected(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= size:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def pack(codes: np.ndarray) -> bytes:
    """32-bit numbers with their bytes by place, which compresses best."""
    return codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def word_blocks(split: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per block of ``split`` (``doc_id``, ``part``, ``words``): ``block``,
    ``part``, ``doc_ids``, ``sizes`` (words of each document), ``codes`` (see
    ``pack``), ``words`` and ``times`` (the dictionary and how often each occurs).

    Every row of ``split`` is in one block, also those without words or with a
    repeated or null ``doc_id``; ``part`` must not be null.
    """
    schema = pa.schema([("block", pa.int64()), ("part", pa.string()), ("doc_ids", pa.list_(pa.int64())),
                        ("sizes", pa.list_(pa.int32())), ("codes", pa.binary()), ("words", pa.list_(pa.string())),
                        ("times", pa.list_(pa.int64()))])

    def row(block: int, part: str, own: pa.Table) -> pa.RecordBatch:
        words = own.column("words").combine_chunks()
        found = words.flatten().dictionary_encode()
        codes = found.indices.to_numpy()
        times = np.bincount(codes, minlength=len(found.dictionary))
        order = np.argsort(-times, kind="stable")
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order))
        return pa.RecordBatch.from_pydict({
            "block": [block], "part": [part], "doc_ids": [own.column("doc_id").combine_chunks()],
            "sizes": [np.diff(words.offsets.to_numpy()).astype(np.int32)], "codes": [pack(rank[codes])],
            "words": [found.dictionary.take(pa.array(order))], "times": [times[order]]}, schema=schema)

    def encode(batches):
        block = TaskContext.get().partitionId() << 32
        for table in _collected(batches, block_bytes):
            parts = pc.unique(table.column("part")).to_pylist()
            for part in parts:
                yield row(block, part, table if len(parts) == 1 else table.filter(pc.equal(table.column("part"), part)))
                block += 1
            del table
        pa.default_memory_pool().release_unused()  # the worker goes on to other tasks

    blocks = split.select("doc_id", "part", "words").mapInArrow(
        encode, "block long, part string, doc_ids array<long>, sizes array<int>, codes binary, words array<string>, times array<long>")
    path = fresh_dir(split.sparkSession, "blocks")
    landed = write_bucketed(blocks, path, ["block"])
    delete_on_exit(split.sparkSession, path)
    return landed


def dictionary(blocks: DataFrame) -> DataFrame:
    """One row per distinct word of a block: ``block``, ``part``, ``code``, ``word``, ``times``."""
    return (blocks.select("block", "part", F.posexplode(F.arrays_zip("words", "times")).alias("code", "entry"))
            .select("block", "part", "code", F.col("entry.words").alias("word"), F.col("entry.times").alias("times")))
