"""Word-shingle hashes of many texts at once, with numpy over Arrow buffers.

A word is a run of characters other than space and the control characters 9 to 13; A-Z
count as a-z. A text's shingles are its runs of `width` words; a text with fewer words
has one shingle, the whole word sequence; a text without words has none. Words are
hashed as polynomials modulo 2^64 over their UTF-8 bytes, so one cumulative sum over a
batch of texts yields every word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 500_000
BATCH_ROWS = 1_000
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambling, so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse, modulo 2^64."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            table = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most BATCH_ROWS, to keep a task's arrays small."""
    for batch in batches:
        for start in range(0, len(batch), BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of consecutive rows; NULL counts as an empty text.

    A chunk holds about CHUNK_BYTES, or one longer text, which bounds a task's memory.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield first, raw[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every word's hash, and per row the index of its first word (plus the total)."""
    word = (raw != 32) & ((raw < 9) | (raw > 13))
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(raw))]
    starts = word.copy()
    starts[1:] &= ~word[:-1]
    starts[inner] = word[inner]
    ends = word.copy()
    ends[:-1] &= ~word[1:]
    ends[inner - 1] = word[inner - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    up, down = _power_table(len(raw) + 1)
    lower = raw + np.uint8(32) * ((raw >= 65) & (raw <= 90))
    sums = np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * up[: len(raw)], dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mix((sums[ends] - before) * down[starts]), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes, in row order."""
    weights = np.array([pow(BASE, k + 2, 2**64) for k in range(width)], np.uint64)
    for _, raw, offsets in text_chunks(texts):
        words, first = word_hashes(raw, offsets)
        n = len(words) - width + 1
        runs = np.zeros(max(n, 0), np.uint64)
        for k in range(width if n > 0 else 0):
            runs += words[k : k + n] * weights[k]
        runs = mix(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                total = np.sum(words[a:b] * weights[: b - a], dtype=np.uint64)
                yield mix(np.array([b - a], np.uint64) + total)
            else:
                yield np.zeros(0, np.uint64)
