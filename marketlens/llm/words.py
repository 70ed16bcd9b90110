"""Words, windows and their hashes for whole text columns, computed with numpy.

Tasks receive Arrow batches. The UTF-8 bytes of a batch's texts lie in one
buffer, so words, word hashes and window hashes of many documents come from a
few array operations instead of a loop over words. A word is a run of bytes
outside ``[\\x20\\x09-\\x0D]``; these are ASCII, so working on bytes gives the
same words as working on characters. Memory follows ``CHUNK_BYTES`` or the
longest single text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
PIECE = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                lookup: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each span ``values[start:end]``; starts and ends ascend.

    A running sum of ``value * base**position`` gives every span's polynomial
    by one subtraction and one multiplication, whatever the spans overlap.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        lo = int(starts[i])
        j = max(i + 1, int(np.searchsorted(starts, lo + PIECE)))
        piece = values[lo:int(ends[j - 1])]
        if lookup is not None:
            piece = lookup[piece]
        up, down = _powers_of_base(len(piece) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * up[:len(piece)], out=total[1:])
        s, e = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = mix((total[e] - total[s]) * down[s] + (e - s).astype(np.uint64))
        i = j
    return out


@dataclass
class Words:
    """The words of some consecutive documents of a batch."""

    row: int             # batch row of the first document
    data: np.ndarray     # UTF-8 bytes of the documents, one after another
    bounds: np.ndarray   # document i has the bytes bounds[i]:bounds[i + 1]
    starts: np.ndarray   # byte range of each word
    ends: np.ndarray
    docs: np.ndarray     # document i has the words docs[i]:docs[i + 1]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.docs)

    def hashes(self, lower: bool = False) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends, BYTE_VALUES[ASCII_LOWER] if lower else BYTE_VALUES)

    def window_starts(self, size: int) -> np.ndarray:
        """First word of every window of ``size`` words inside one document."""
        last = np.repeat(self.docs[1:], self.counts())
        first = np.arange(len(last))
        return first[first + size <= last]


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) \
        else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), bounds


def split_words(data: np.ndarray, bounds: np.ndarray, row: int = 0, between: np.ndarray = IS_SPACE) -> Words:
    """Words of consecutive texts; ``between`` marks the bytes that part them."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~between[data]
    start = inside[1:-1] & ~inside[:-2]
    end = inside[1:-1] & ~inside[2:]
    filled = bounds[:-1] < bounds[1:]
    first, last = bounds[:-1][filled], bounds[1:][filled] - 1
    start[first] = inside[first + 1]
    end[last] = inside[last + 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return Words(row, data, bounds, starts, ends, np.searchsorted(starts, bounds))


def line_ranges(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte (exclusive) of every line of every document."""
    breaks = np.flatnonzero(words.data == 10)
    return (np.sort(np.concatenate((words.bounds[:-1], breaks + 1))),
            np.sort(np.concatenate((breaks, words.bounds[1:]))))


def word_chunks(texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES,
                between: np.ndarray = IS_SPACE) -> Iterator[Words]:
    """The column's documents in order, some at a time: up to ``chunk_bytes``
    of text, or one longer document alone."""
    data, bounds = text_buffer(texts)
    i, n = 0, len(bounds) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + chunk_bytes, side="right")) - 1)
        j = min(j, n)
        yield split_words(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i], i, between)
        i = j


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices ``values[start:start + size]`` one after another, and where
    each begins in the result (with the end of the last)."""
    after = np.concatenate(([0], np.cumsum(sizes)))
    return values[np.repeat(starts - after[:-1], sizes) + np.arange(after[-1])], after


def joined_words(words: Words, keep: np.ndarray | None = None) -> list[bytes]:
    """Each document's words (those marked in ``keep``), joined by one space."""
    starts, ends = (words.starts, words.ends) if keep is None else (words.starts[keep], words.ends[keep])
    docs = words.docs if keep is None else np.concatenate(([0], np.cumsum(keep)))[words.docs]
    text, after = gather(np.append(words.data, np.uint8(0x20)), starts, ends - starts + 1)
    text[after[1:] - 1] = 0x20
    flat = text.tobytes()
    return [flat[after[a]:after[b] - 1] if b > a else b"" for a, b in zip(docs[:-1], docs[1:], strict=True)]
