"""Encode texts with a SentencePiece BPE model and decode them, in numpy.

A text is cut into words: runs of the space symbol with what follows. No piece
goes on past the end of a word, so each distinct word of a chunk is encoded
once. The symbols of all distinct words lie in one array. Every round finds the
best-ranked pair of neighbours in each word, merges the leftmost such pair of all
words at once and closes the gaps, until no word has a pair that forms a piece.

Long words (text without spaces) would need a round for each of their pieces.
There, pairs merge at once wherever no better one lies within the length of the
longest piece, as nothing further away can change them before their turn.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import documents
from marketlens.llm.words import BYTE_VALUES, gather, mix, span_hashes, text_buffer

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
CHUNK_BYTES = 2 << 20
LONG_WORD = 48
NO_PAIR = np.iinfo(np.int32).max


@dataclass
class Vocabulary:
    """What encoding and decoding need of a model; small enough to send to every task."""

    begin: int
    end: int
    symbols: np.ndarray       # by code point: the character's symbol, -1 if no piece holds it
    pair_keys: np.ndarray     # sorted (left symbol << 32) + right symbol
    pair_ids: np.ndarray      # the piece a pair forms
    ranks: np.ndarray         # by piece: its place in the order of merging
    calm: np.ndarray          # by piece: merging it never makes a better-ranked pair
    byte_ids: np.ndarray      # by byte value: its piece
    reach: int                # characters of the longest piece
    space_run: int            # spaces that merge into one piece from the left, after all else; 0 if they don't
    texts: np.ndarray         # UTF-8 bytes of all pieces, one after another
    text_starts: np.ndarray


def load_vocabulary(path: str) -> Vocabulary:
    """Read a BPE model with byte pieces, a leading space symbol and no text normalisation."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(size)]
    plain = {n: i for i, n in enumerate(names)
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    if any(SPACE in n.lstrip(SPACE) for n in plain):
        raise ValueError("pieces that continue past a space are not supported")
    number = dict(plain)
    for char in sorted({c for n in plain for c in n}):
        number.setdefault(char, len(names) + len(number) - len(plain))
    symbols = np.full(0x110000, -1, np.int32)
    for name, i in number.items():
        if len(name) == 1:
            symbols[ord(name)] = i
    order = {score: rank for rank, score in enumerate(sorted({model.get_score(i) for i in plain.values()}, reverse=True))}
    ranks = np.full(size, NO_PAIR, np.int32)
    for i in plain.values():
        ranks[i] = order[model.get_score(i)]
    calm, pairs = np.ones(size, bool), []
    for name, i in plain.items():
        for cut in range(1, len(name)):
            left, right = number.get(name[:cut]), number.get(name[cut:])
            for part in (left, right):
                if part is not None and part < size and ranks[part] >= ranks[i]:
                    calm[part] = False
            if left is not None and right is not None:
                pairs.append(((left << 32) + right, i))
    keys, ids = (np.array(x, np.int64) for x in zip(*sorted(pairs), strict=True))
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    value = {int(i): bytes([b]) for b, i in enumerate(byte_ids)}
    texts = [value.get(i, b"" if model.is_control(i) else n.replace(SPACE, " ").encode()) for i, n in enumerate(names)]
    found = Vocabulary(model.bos_id(), model.eos_id(), symbols, keys, ids.astype(np.int32), ranks, calm, byte_ids,
                       max(map(len, plain)), 0, np.frombuffer(b"".join(texts), np.uint8),
                       np.concatenate(([0], np.cumsum([len(t) for t in texts]))))
    found.space_run = _space_run(found, [n for n in plain if n.startswith(SPACE * 2)], plain)
    return found


def _space_run(v: Vocabulary, runs: list[str], plain: dict[str, int]) -> int:
    """The length of the longest piece of spaces if longer runs always begin
    with that piece and all such pieces merge after any others; else 0."""
    longest = max(map(len, runs), default=0)
    worst = v.ranks[[*plain.values()]].max()
    if not longest or any(set(n) != {SPACE} or v.ranks[plain[n]] != worst for n in runs):
        return 0

    def merged(n):
        return merge_words(v, np.full(n, plain[SPACE], np.int32), np.zeros(n, np.int64), False)[0].tolist()

    return longest * all(merged(longest + n) == [plain[SPACE * longest], *merged(n)] for n in range(1, longest + 1))


def _find_pairs(v: Vocabulary, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The piece that each two symbols form, or -1."""
    keys = (left.astype(np.int64) << 32) + right
    at = np.minimum(np.searchsorted(v.pair_keys, keys), len(v.pair_keys) - 1)
    return np.where((v.pair_keys[at] == keys) & (left >= 0) & (right >= 0), v.pair_ids[at], -1)


def _best_in_word(rank: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Position of the leftmost best pair of each word that has a pair."""
    starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
    best = np.minimum.reduceat(rank, starts)
    hit = np.flatnonzero((rank == np.repeat(best, np.diff(np.append(starts, len(rank))))) & (rank != NO_PAIR))
    return hit[np.concatenate(([True], word[hit][1:] != word[hit][:-1]))] if len(hit) else hit


def _best_nearby(rank: np.ndarray, made: np.ndarray, symbol: np.ndarray, v: Vocabulary) -> np.ndarray:
    """Positions of pairs with no better pair within reach on either side. Of
    equal pairs the left one goes first; others go along unless merging it
    would make a better pair with what stands beside it."""
    def lowest(values):  # of the ``reach`` values before each
        padded = np.concatenate((np.full(v.reach, NO_PAIR, np.int32), values))
        return np.lib.stride_tricks.sliding_window_view(padded, v.reach)[:-1].min(1)

    at = np.arange(len(rank))
    before, after = lowest(rank), lowest(rank[::-1])[::-1]
    hit = (rank != NO_PAIR) & (rank <= after) & (rank <= before)
    loud = np.flatnonzero(hit & ~v.calm[made])
    beside = [np.where(loud > 0, symbol[loud - 1], -1), np.where(loud > 1, made[loud - 2], -1)]
    new = [_find_pairs(v, x, made[loud]) for x in beside]
    new.append(_find_pairs(v, made[loud], np.where(loud + 2 < len(rank), symbol[np.minimum(loud + 2, len(rank) - 1)], -1)))
    better = np.zeros(len(loud), bool)
    for piece in new:
        better |= (piece >= 0) & (v.ranks[piece] <= rank[loud])
    last = np.full(len(rank) + 1, -v.reach - 1)
    last[loud[better] + 1] = loud[better]
    hit &= (rank < before) | (np.maximum.accumulate(last)[:-1] < at - v.reach)
    run = np.maximum.accumulate(np.where(np.concatenate(([True], rank[1:] != rank[:-1])), at, 0))
    missed = np.maximum.accumulate(np.where(hit, -1, at))
    return np.flatnonzero(hit & (missed < run) & ((at - run) % 2 == 0))


def merge_words(v: Vocabulary, symbol: np.ndarray, word: np.ndarray, nearby: bool) -> tuple[np.ndarray, ...]:
    """Merge the symbols of words until no pair forms a piece. Returns symbols,
    their words and the position each began at, in the order of the words."""
    place = np.arange(len(symbol))
    done: list[tuple[np.ndarray, ...]] = []
    made = np.append(_find_pairs(v, symbol[:-1], symbol[1:]), -1)
    made[:-1][word[1:] != word[:-1]] = -1
    while len(symbol):
        rank = np.where(made >= 0, v.ranks[made], NO_PAIR)
        open_words = np.zeros(int(word[-1]) + 1, bool)
        open_words[word[made >= 0]] = True
        still = open_words[word]
        if not still.all():  # words without a pair are finished
            done.append((symbol[~still], word[~still], place[~still]))
            symbol, word, place, made, rank = symbol[still], word[still], place[still], made[still], rank[still]
            if not len(symbol):
                break
        hit = _best_nearby(rank, made, symbol, v) if nearby else _best_in_word(rank, word)
        symbol[hit] = made[hit]
        keep = np.ones(len(symbol), bool)
        keep[hit + 1] = False
        at = (np.cumsum(keep) - 1)[hit]
        symbol, word, place, made = symbol[keep], word[keep], place[keep], made[keep]
        for left in (at - 1, at):
            left = left[(left >= 0) & (left + 1 < len(symbol))]
            made[left] = np.where(word[left] == word[left + 1], _find_pairs(v, symbol[left], symbol[left + 1]), -1)
        made[-1] = -1
    symbol, word, place = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (symbol, word, place)
    order = np.argsort(place)
    return symbol[order], word[order], place[order]


def encode(v: Vocabulary, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of consecutive texts (UTF-8 ``data``, text i is
    ``bounds[i]:bounds[i + 1]``), and where each text's ids begin."""
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    ends = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[bounds]
    filled = np.flatnonzero(np.diff(ends))
    chars = np.insert(chars, ends[filled], 0x20)
    chars = np.where(chars == 0x20, ord(SPACE), chars)
    ends = ends + np.searchsorted(filled, np.arange(len(ends)))
    if not len(chars):
        return np.zeros(0, np.int32), ends
    space = chars == ord(SPACE)
    first = space & ~np.concatenate(([False], space[:-1]))
    first[ends[:-1][filled]] = True
    if v.space_run:  # a long run of spaces is as good as words of the longest piece
        at = np.arange(len(chars))
        first |= space & ((at - np.maximum.accumulate(np.where(first, at, 0))) % v.space_run == 0)
    starts = np.flatnonzero(first)
    stops = np.append(starts[1:], len(chars))
    keys = span_hashes(mix(chars.astype(np.uint64) + np.uint64(1)), starts, stops)
    _, sample, of = np.unique(keys, return_index=True, return_inverse=True)

    sizes = (stops - starts)[sample]
    ids, counts = [], np.zeros(len(sample), np.int64)
    where = np.zeros(len(sample), np.int64)
    total = 0
    for nearby in (False, True):
        group = np.flatnonzero((sizes > LONG_WORD) == nearby)
        if not len(group):
            continue
        text, _ = gather(chars, starts[sample[group]], sizes[group])
        symbol, word, place = merge_words(v, v.symbols[text], np.repeat(np.arange(len(group)), sizes[group]), nearby)
        known = (symbol >= 0) & (symbol < len(v.ranks))
        char = text[place]
        width = np.where(known, 1, 1 + (char >= 0x80) + (char >= 0x800) + (char >= 0x10000))
        out = np.repeat(symbol, width)
        if not known.all():
            raw = np.frombuffer(char[~known].astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
            out[np.repeat(~known, width)] = v.byte_ids[raw]
        counts[group] = np.bincount(word, weights=width, minlength=len(group)).astype(np.int64)
        where[group] = total + np.concatenate(([0], np.cumsum(counts[group])[:-1]))
        total += len(out)
        ids.append(out)
    flat, after = gather(np.concatenate(ids), where[of], counts[of])
    return flat, after[np.searchsorted(starts, ends)]


def decode(v: Vocabulary, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """The UTF-8 text of each run of ids, without the space that encoding puts first."""
    text, after = gather(v.texts, v.text_starts[ids], np.diff(v.text_starts)[ids])
    flat, cuts = text.tobytes(), after[bounds]
    return [flat[a + (flat[a:a + 1] == b" "):b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``ids`` (with the
    begin and end ids) and ``decoded``, the text those ids give. Null counts as
    empty. Only the application's own process reads ``model_file``."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))

    def run(batches):
        v = vocabulary.value
        for batch in batches:
            data, bounds = text_buffer(batch.column("text"))
            i = 0
            while i < batch.num_rows:
                j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + CHUNK_BYTES, side="right")) - 1)
                j = min(j, batch.num_rows)
                ids, cuts = encode(v, data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i])
                both = np.insert(ids, np.repeat(cuts, 2)[1:-1], np.tile([v.begin, v.end], j - i))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(i, j - i),
                    pa.ListArray.from_arrays(pa.array(cuts + 2 * np.arange(j - i + 1), pa.int32()), pa.array(both, pa.int32())),
                    pa.array([t.decode() for t in decode(v, ids, cuts)], pa.string())], ["doc_id", "ids", "decoded"])
                i = j

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def id_digests(encoded: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, and digests of the ids (little-endian 32-bit) and of the decoded text."""
    def digest(batches):
        for batch in batches:
            ids = batch.column("ids")
            flat, cuts = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_tokens": np.diff(cuts).astype(np.int64),
                "ids_sha256": [hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(cuts[:-1], cuts[1:], strict=True)],
                "decoded_sha256": batch.column("decoded_sha256")})

    return encoded.select("doc_id", "ids", F.sha2("decoded", 256).alias("decoded_sha256")).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents with the model in ``tokenizer_dir``
    (by default the folder that ``TOKENIZER_DIR`` names)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return id_digests(encode_texts(documents(spark, root), os.path.join(folder, MODEL_FILE)))
