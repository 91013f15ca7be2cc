"""Words of UTF-8 texts as arrays: one pass over the bytes of a whole Arrow batch.

A word is a run of the characters ``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]`` after A-Z were
lower-cased: digits, a-z and everything beyond ASCII. All bytes of a character beyond
ASCII are 0x80 or higher, so words can be cut on the bytes without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_BYTES = np.arange(256, dtype=np.uint8)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_WORD = ((_BYTES >= 48) & (_BYTES <= 57)) | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
# Each byte lower-cased, and every byte between words turned into a space.
FOLD = np.where(_WORD, np.where(_UPPER, _BYTES + 32, _BYTES), 32).astype(np.uint8)

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that nearby inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces whose texts hold about ``most`` bytes (or one text)."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array and the offset of each text in it; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    buffers = texts.buffers()
    at = np.frombuffer(buffers[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], np.uint8)[at[0]:at[-1]] if buffers[2] is not None else np.empty(0, np.uint8)
    return data, at - at[0]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``: a polynomial, read off running sums."""
    power = np.full(len(data) + 1, _FACTOR, np.uint64)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=total[1:])
    power = np.full(len(data) + 1, _INVERSE, np.uint64)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    return mix((total[end] - total[start]) * power[start])


@dataclass
class Words:
    """Words of a batch: byte ranges, 64-bit hashes, and where each text's words begin."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text(self, i: int) -> slice:
        return slice(self.first[i], self.first[i + 1])

    def word(self, k: int) -> bytes:
        return self.data[self.start[k]:self.end[k]].tobytes()


def words(texts: pa.Array) -> Words:
    """Cut a batch of texts into hashed words."""
    data, at = utf8(texts)
    data = FOLD[data]
    inside = data != 32
    fresh, last = inside.copy(), inside.copy()
    fresh[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edge = at[(at > 0) & (at < len(data))]
    fresh[edge] = inside[edge]
    last[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(fresh), np.flatnonzero(last) + 1
    return Words(data, start, end, span_hashes(data, start, end), np.searchsorted(start, at))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` words; a shorter text gives one run, an empty one none."""
    if len(hashes) == 0:
        return hashes
    length = min(length, len(hashes))
    out = np.zeros(len(hashes) - length + 1, np.uint64)
    for i in range(length):
        out = out * np.uint64(_FACTOR) + hashes[i:len(out) + i]
    return mix(out)
