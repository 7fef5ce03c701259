"""Words of many documents at once, as arrays over their UTF-8 bytes.

The texts of a record batch are handled in chunks of a few megabytes, so the
memory a task needs depends on its longest text, not on the size of its batch.
Every byte of a multi-byte character is 0x80 or more; a word class over ASCII
characters is therefore a class over bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000
SPACE = 0x20
_BASE = 0x9E3779B97F4A7C15 | 1


def byte_class(*excluded: tuple[int, int]) -> np.ndarray:
    """Which bytes belong to a word: all but the given inclusive ranges."""
    inside = np.ones(256, bool)
    for first, last in excluded:
        inside[first : last + 1] = False
    return inside


#: Everything but blanks; and letters, digits and all that is not ASCII.
NON_SPACE = byte_class((0x09, 0x0D), (0x20, 0x20))
ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _lower() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 0x20
    return table


@cache
def _codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers from 0 to n - 1, and their inverses modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for k, factor in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0][:n], _powers[1][:n]


@dataclass
class Chunk:
    """Texts of rows [first, first + len(starts)) of a batch, lower-cased (A-Z
    only), each followed by a blank."""

    first: int
    data: np.ndarray
    starts: np.ndarray

    def words(self, inside: np.ndarray) -> Words:
        mask = np.zeros(len(self.data) + 1, np.int8)
        mask[1:] = inside[self.data]
        edges = np.flatnonzero(np.diff(mask))
        starts, ends = edges[0::2], edges[1::2]
        return Words(self, starts, ends, np.searchsorted(starts, np.append(self.starts, len(self.data))))


@dataclass
class Words:
    """Words by byte position; those of text i are [bounds[i], bounds[i + 1])."""

    chunk: Chunk
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """64-bit hash of each word, the same wherever the word stands."""
        up, down = _power_tables(len(self.chunk.data) + 1)
        sums = np.zeros(len(self.chunk.data) + 1, np.uint64)
        np.cumsum(_codes()[self.chunk.data] * up[:-1], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts])


def chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The column's texts in chunks of about `limit` bytes and fewer than 2**16
    texts; null reads as empty."""
    texts = column.cast(pa.binary()).to_pylist()
    first, size, part = 0, 0, []
    for i, text in enumerate(texts):
        text = text or b""
        if part and (size + len(text) > limit or len(part) == 0xFFFF):
            yield _chunk(first, part)
            first, size, part = i, 0, []
        part.append(text)
        size += len(text) + 1
    if part:
        yield _chunk(first, part)


def _chunk(first: int, texts: list[bytes]) -> Chunk:
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    return Chunk(first, _lower()[data], np.cumsum(lengths) - lengths)
