"""Byte-level BPE over a table of distinct words.

Spark splits the texts into words, as the tokenizer does before it merges bytes.
Merges never cross a word, so each distinct word of the corpus is encoded once:
the dictionaries of all blocks of texts meet sorted by word, and the ids go back
to each block, where a word's place in a text finds them. Decoding joins ids with
the table of pieces, which has one row per id and is sent to every task.
"""

from __future__ import annotations

import heapq
import json
import os
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import documents, land
from marketlens.llm.pieces import NO_PAIR, merge_words
from marketlens.llm.word_blocks import dictionary, unpack, word_blocks
from marketlens.llm.words import gather, text_buffer

MODEL_FILE = "byte_bpe_50k.json"
LONG_WORD = 64
CHUNK_WORDS = 1 << 18
# Letters, contractions, digits or other signs, most with up to one space before
# them; then white space, the last of which goes with the word that follows.
_SPACE = r"\t-\r\x{85}\p{Z}"
WORD = (rf" ?\p{{L}}++|'(?:[stmd]|re|ve|ll)| ?\p{{N}}++| ?[^{_SPACE}\p{{L}}\p{{N}}]++"
        rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


@dataclass
class Merges:
    """What encoding and decoding need of a tokenizer file."""

    byte_ids: np.ndarray                                  # by byte value
    merges: dict[tuple[int, int], int]                    # two ids: the id that they form
    pair_keys: np.ndarray                                 # the same, sorted: (left id << 32) + right id
    pair_ids: np.ndarray
    ranks: np.ndarray                                     # by id: its place in the order of merging
    specials: dict[str, int]                              # texts that are one id as they stand
    pieces: np.ndarray                                    # UTF-8 bytes of all pieces, one after another
    piece_starts: np.ndarray                              # where each id's piece begins, and the end of the last


def byte_letters() -> list[str]:
    """The letter by which tokenizer files write each byte: printable Latin-1
    characters stand for themselves, the others for those from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def load_merges(path: str) -> Merges:
    """Read a byte-level BPE tokenizer without normalisation or added spaces."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, before, added = spec["model"], spec["pre_tokenizer"], spec["added_tokens"]
    if (spec["normalizer"] or before["type"] != "ByteLevel" or before["add_prefix_space"] or not before["use_regex"]
            or model.get("ignore_merges") or any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip"))):
        raise ValueError(f"{path}: only plain byte-level BPE is supported")
    ids, letters = model["vocab"], byte_letters()
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    specials = {t["content"]: t["id"] for t in added}
    value = {letter: b for b, letter in enumerate(letters)}
    pieces = [b""] * (1 + max([*ids.values(), *specials.values()]))
    for text, i in ids.items():
        pieces[i] = bytes(value[c] for c in text)
    for text, i in specials.items():
        pieces[i] = text.encode()
    merges = {(ids[a], ids[b]): ids[a + b] for a, b in pairs}
    if len({*merges.values()}) < len(pairs):
        raise ValueError(f"{path}: pieces that form in several ways are not supported")
    ranks = np.full(len(pieces), NO_PAIR, np.int32)
    ranks[[*merges.values()]] = np.arange(len(merges))
    keys = np.array([(a << 32) + b for a, b in merges], np.int64)
    order = np.argsort(keys)
    return Merges(np.array([ids[c] for c in letters], np.int32), merges, keys[order],
                  np.array([*merges.values()], np.int32)[order], ranks, specials, np.frombuffer(b"".join(pieces), np.uint8), np.concatenate(([0], np.cumsum([len(p) for p in pieces]))))


def encode_long(v: Merges, word: bytes) -> list[int]:
    """Merge a word's bytes, best-ranked and then leftmost pair first. A heap
    holds the pairs, so long words take little more per byte than short ones."""
    symbols: list[int | None] = v.byte_ids[np.frombuffer(word, np.uint8)].tolist()
    n = len(symbols)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    heap = [(v.ranks[v.merges[pair]], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False))
            if pair in v.merges]
    heapq.heapify(heap)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j == n or (symbols[i], symbols[j]) != pair:  # one of the two has merged meanwhile
            continue
        symbols[i], symbols[j] = v.merges[pair], None
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
        for left, right in ((before[i], i), (i, after[i])):
            if left >= 0 and right < n and (pair := (symbols[left], symbols[right])) in v.merges:
                heapq.heappush(heap, (v.ranks[v.merges[pair]], left, pair))
    return [s for s in symbols if s is not None]


def encode_words(v: Merges, words: pa.Array) -> pa.ListArray:
    """The ids of each word: short words merge all at once, long ones by themselves."""
    data, bounds = text_buffer(words)
    sizes = np.diff(bounds)
    apart = {i: encode_long(v, data[bounds[i]:bounds[i + 1]].tobytes()) for i in np.flatnonzero(sizes > LONG_WORD)}
    for text, i in v.specials.items():
        apart |= dict.fromkeys(np.flatnonzero(pc.equal(words, text).to_numpy(zero_copy_only=False)), [i])
    short = np.ones(len(words), bool)
    short[[*apart]] = False
    text, _ = gather(data, bounds[:-1][short], sizes[short])
    ids, of, _ = merge_words(v, v.byte_ids[text], np.repeat(np.flatnonzero(short), sizes[short]), False)
    counts = np.bincount(of, minlength=len(words))
    for i, own in apart.items():
        counts[i] = len(own)
    cuts = np.concatenate(([0], np.cumsum(counts)))
    flat = np.empty(cuts[-1], np.int32)
    flat[np.repeat(short, counts)] = ids
    for i, own in apart.items():
        flat[cuts[i]:cuts[i + 1]] = own
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(flat))


def decode(v: Merges, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
    """The text of each run of ids; bytes that form no character show as U+FFFD."""
    found, after = gather(v.pieces, v.piece_starts[ids], np.diff(v.piece_starts)[ids])
    flat, cuts = found.tobytes(), after[bounds]
    return [flat[a:b].decode(errors="replace") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def split_words(text: Column, specials: list[str]) -> Column:
    """The words of a text, in order; special texts stand alone."""
    def plain(part):
        return F.regexp_extract_all(part, F.lit(WORD), F.lit(0))

    if not specials:
        return plain(text)
    either = "|".join(rf"\Q{s}\E" for s in specials)
    parts = F.split(text, f"(?<={either})|(?={either})")
    apart = F.flatten(F.transform(parts, lambda p: F.when(p.isin(specials), F.array(p)).otherwise(plain(p))))
    return F.when(reduce(or_, (text.contains(s) for s in specials)), apart).otherwise(plain(text))


def _encode_once(entries: DataFrame, merges) -> DataFrame:
    """``block``, ``code`` and the ids of the word for every row of ``entries``.
    Equal words arrive one after another, so each is encoded once."""
    def run(batches):
        last = None
        for batch in batches:
            found = batch.column("word").dictionary_encode()
            words = found.dictionary
            if last is not None and words[0] == last[0]:
                ids = pa.concat_arrays([last[1], encode_words(merges.value, words[1:])])
            else:
                ids = encode_words(merges.value, words)
            last = words[-1], ids[-1:]
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("code"), ids.take(found.indices)],
                                             ["block", "code", "ids"])

    return (entries.select("word", "block", "code").repartition("word").sortWithinPartitions("word")
            .mapInArrow(run, "block long, code int, ids array<int>"))


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_tokens``, ``ids``
    (32-bit little-endian numbers, as files of tokens hold them) and ``decoded``, the
    text those ids give. Null counts as empty and has no ids; rows that repeat or lack
    a ``doc_id`` are encoded each for itself; an empty table gives an empty one. Only
    the application's own process reads ``model_file``."""
    loaded = load_merges(model_file)
    merges = docs.sparkSession.sparkContext.broadcast(loaded)
    words = split_words(F.coalesce("text", F.lit("")), list(loaded.specials))
    blocks = word_blocks(docs.select("doc_id", F.lit("").alias("part"), words.alias("words")))
    found = land(_encode_once(dictionary(blocks), merges), "word-ids")
    out = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])

    def assemble(block: pa.Table, words: pa.Table) -> pa.Table:
        own = words.sort_by("code").column("ids").combine_chunks()
        values, starts, sizes = own.values.to_numpy(), own.offsets.to_numpy()[:-1], np.diff(own.offsets.to_numpy())
        codes, ids = unpack(block.column("codes")[0].as_py()), block.column("doc_ids")[0].values
        ends = np.concatenate(([0], np.cumsum(block.column("sizes")[0].values.to_numpy())))
        done, i = [], 0
        while i < len(ids):  # some documents at a time
            j = min(len(ids), max(i + 1, int(np.searchsorted(ends, ends[i] + CHUNK_WORDS, side="right")) - 1))
            part = codes[ends[i]:ends[j]]
            flat, after = gather(values, starts[part], sizes[part])
            cuts = after[ends[i:j + 1] - ends[i]]
            done.append(pa.RecordBatch.from_arrays([
                ids.slice(i, j - i), pa.array(np.diff(cuts)),
                pa.array([flat[a:b].astype("<u4").tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
                pa.array(decode(merges.value, flat, cuts), pa.string())], schema=out))
            i = j
        return pa.Table.from_batches(done, out)

    return (blocks.select("block", "doc_ids", "sizes", "codes").groupBy("block").cogroup(found.groupBy("block"))
            .applyInArrow(assemble, "doc_id long, n_tokens long, ids binary, decoded string"))


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents with the tokenizer in ``tokenizer_dir``
    (by default the folder that ``TOKENIZER_DIR`` names)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoded = encode_texts(documents(spark, root), os.path.join(folder, MODEL_FILE))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
