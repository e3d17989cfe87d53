"""Vectorised hashing of words and word sequences in Arrow string arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text is hashed in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 1 << 20



def alphabet(parting: bytes, lower: bool = False) -> np.ndarray:
    """What each byte counts as within words: 0 if it is in `parting`; with `lower`, A to Z as a to z."""
    codes = np.arange(1, 257, dtype=np.uint16)
    if lower:
        codes[65:91] += 32
    codes[np.frombuffer(parting, np.uint8)] = 0
    return codes


SPACE = bytes([9, 10, 11, 12, 13, 32])
WORDS, LOWER_WORDS = alphabet(SPACE), alphabet(SPACE, True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the output (splitmix64's last step)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def multipliers(n: int, seed: int) -> np.ndarray:
    """n fixed pseudo-random odd numbers of 64 bits."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 40)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about `limit` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at, done = 0, 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(at, end - at)
            at, done = end, int(ends[end - 1])


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and where each text begins (one more entry than texts)."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_starts(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the words begin: runs of codes other than 0, each within one text."""
    word = codes > 0
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = word[first]
    return np.flatnonzero(begins)


def word_hashes(texts: pa.Array, codes: np.ndarray = WORDS, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where each text's words begin.

    Words are runs of bytes that `codes` gives a number other than 0, by default all but
    ASCII white space; null counts as empty.
    """
    data, offsets = byte_view(texts)
    data = codes[data]
    starts = word_starts(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = data[starts[0]:].astype(np.uint64)
    values *= multipliers(int(lengths.max()), seed)[place]
    return mix(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, offsets)


def sequence_hashes(words: np.ndarray, size: int, seed: int = 2, at: np.ndarray | None = None) -> np.ndarray:
    """The hash of each `size` consecutive words, from every word or from those at `at`."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count if at is None else len(at), np.uint64)
    for j, m in enumerate(multipliers(size, seed)):
        total += (words[j:j + count] if at is None else words[at + j]) * m
    return mix(total)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For every word, the index of its text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def as_long(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))
