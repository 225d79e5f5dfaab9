"""Words of many texts at once: Arrow slices, normalised words, 64-bit hashes.

The operators of this package read texts in Arrow batches.  These helpers cut
a batch into slices of bounded size and find and hash all words of a slice
with array operations, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
SPACE = 32

#: Byte table: A-Z to lower case; digits, letters and all non-ASCII bytes stay, the rest separates words.
LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else SPACE
    for b in range(256)
)


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose ``column`` holds about ``size`` bytes; a longer text is a slice alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every text; a null is empty."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


class Words(NamedTuple):
    """Words of a list of texts, in order: text index, byte range in ``data`` and hash."""

    data: bytes
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words at the end
    offset: np.ndarray  # where each text starts in data


def find_words(texts: list[bytes], table: bytes | None = LETTERS) -> Words:
    """Find and hash all words of ``texts``; ``table`` maps separators to spaces."""
    data = b" " + b" ".join(texts) + b" "
    if table is not None:
        data = data.translate(table)
    codes = np.frombuffer(data, dtype=np.uint8)
    inside = codes != SPACE
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    size = 1 << max(19, (len(data) - 1).bit_length())
    powers, inverse = _powers(size)
    total = np.cumsum(codes * powers[: len(data)], dtype=np.uint64)
    hashes = mix((total[end - 1] - total[start - 1]) * inverse[start])
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    offset = np.concatenate([[1], 1 + np.cumsum(lengths + 1)])[: len(texts)]
    first = np.append(np.searchsorted(start, offset), len(start))
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(data, text, start, end, hashes, first, offset)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First-word index and hash of every run of ``size`` words within one text."""
    count = len(words.hash) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    total = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words.hash[k : k + count]
    at = np.flatnonzero(words.text[:count] == words.text[size - 1 :])
    return at, mix(total[at])


def range_hashes(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of each range of 64-bit ``values``; equal values in the same order have the same hash anywhere."""
    powers, inverse = _powers(1 << max(19, len(values).bit_length()))
    total = np.append(np.uint64(0), np.cumsum(values * powers[: len(values)], dtype=np.uint64))
    return mix((total[stop] - total[start]) * inverse[start])
