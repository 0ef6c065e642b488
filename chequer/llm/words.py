"""Words of many texts at once, found and hashed with array operations.

A text is cut at the byte level: every ASCII byte is either a separator or
part of a word, and all bytes of non-ASCII characters belong to words. A-Z
count as a-z. This is exact for any word pattern that treats all non-ASCII
characters alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words of letters, digits and non-ASCII characters; punctuation separates.
ALPHANUMERIC = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
# Words of everything but white space; punctuation belongs to the word.
NON_SPACE = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 32 or 9 <= c <= 13 else c for c in range(256))

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MIX = np.uint64(0xBF58476D1CE4E5B9)


@dataclass
class Words:
    """Words of consecutive texts: word ``i`` is ``data[starts[i]:ends[i]]``,
    and text ``d`` has the words ``first[d]`` to ``first[d + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def text(self, start: int, end: int) -> str:
        """Words ``start`` to ``end``, joined by one space each."""
        spans = zip(self.starts[start:end].tolist(), self.ends[start:end].tolist())
        return b" ".join(self.data[a:b] for a, b in spans).decode()


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    values = values ^ (values >> np.uint64(30))
    values = values * _MIX
    return values ^ (values >> np.uint64(31))


def find_words(texts: pa.Array, classes: bytes) -> Words:
    """Words of every text (null: none) and a 64-bit hash of each word."""
    empty, end = (pa.scalar(x, pa.large_string()) for x in ("", "\n"))
    closed = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), empty), empty, end)
    offsets = np.frombuffer(closed.buffers()[1], dtype=np.int64)[closed.offset : closed.offset + len(closed) + 1]
    data = closed.buffers()[2].to_pybytes()[offsets[0] : offsets[-1]].translate(classes) if len(closed) else b""
    offsets = offsets - offsets[0]
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = np.zeros(len(raw) + 1, dtype=np.int8)
    inside[1:] = raw != 32
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    up, down = _powers(1 << max(21, int(len(raw)).bit_length()))
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(raw * up[: len(raw)], out=total[1:])
    hashes = scramble((total[ends] - total[starts]) * down[starts])
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hashes)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words."""
    count = max(0, len(hashes) - length + 1)
    out = np.full(count, length, dtype=np.uint64)
    for i in range(length):
        out = scramble(out * np.uint64(_BASE) + hashes[i : i + count])
    return out


def text_chunks(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``size`` text bytes, so that
    the arrays made from them stay small. A single longer text is one run."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)] if len(sizes) else [0]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)
