"""Words, lines and shingles of many texts at once, found in their UTF-8 bytes with numpy.

A block of texts is one byte array with a boundary per text. Words get 64-bit keys from a
polynomial hash over prefix sums, so the cost is a few array operations per block whatever the
number of words. Texts are cut into blocks of a quarter of a megabyte, whole texts only, so memory does not
depend on the batch that Spark hands over.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import payledger
from payledger.session import ship_package

BLOCK_BYTES = 1 << 18
SPACE = b" \t\n\v\f\r"
_LETTERS = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32

#: Byte classes: whatever is not ASCII white space, and ASCII letters or digits with all non-ASCII characters.
NOT_SPACE = np.array([b not in SPACE for b in range(256)])
WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse, modulo 2^64."""
    inverse = pow(_BASE, -1, 1 << 64)
    both = []
    for base in (_BASE, inverse):
        p = np.full(n + 1, base, np.uint64)
        p[0] = 1
        both.append(np.multiply.accumulate(p))
    return both[0], both[1]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_hash(values: np.ndarray, seed: int = 0) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """A function of start and length that gives a 64-bit key of that stretch of ``values`` (0 to 511)."""
    power, inverse = _powers(1 << max(20, int(len(values)).bit_length()))
    letters = mix(np.arange(1, 513, dtype=np.uint64) + np.uint64(seed * 1000)) | np.uint64(1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(letters[values] * power[: len(values)], out=total[1:])
    return lambda start, length: mix((total[start + length] - total[start]) * inverse[start])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column one after another, and the n+1 boundaries; null is the empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(bounds: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes; a longer text is a block of its own."""
    at, n = 0, len(bounds) - 1
    while at < n:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield at, min(end, n)
        at = min(end, n)


class Runs:
    """Maximal runs of bytes of one class in a block of texts; runs never cross texts.

    ``start`` and ``end`` are byte positions in the block, ``first`` the n+1 run numbers at which
    each text begins, ``text`` the text of each run and ``key`` its content as a 64-bit hash.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, member: np.ndarray, fold_case: bool = False):
        inside = member[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1] | edge[1:-1]
        closes[:-1] &= ~inside[1:] | edge[1:-1]
        self.start, self.end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, bounds)
        self.text = np.repeat(np.arange(len(bounds) - 1), np.diff(self.first))
        self.key = self._keys(data, fold_case)

    def _keys(self, data: np.ndarray, fold_case: bool) -> np.ndarray:
        n = 1 << max(20, int(len(data)).bit_length())
        power, inverse = _powers(n)
        values = (_LETTERS[_FOLD] if fold_case else _LETTERS)[data]
        values *= power[: len(data)]
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values, out=total[1:])
        return mix((total[self.end] - total[self.start]) * inverse[self.start])

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all windows of ``k`` runs within a text, and the run at which each begins."""
        n = len(self) - k + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        key = np.zeros(n, np.uint64)
        for i in range(k):
            key *= np.uint64(0xD6E8FEB86659FD93)
            key += self.key[i : i + n]
        at = np.flatnonzero(self.text[:n] == self.text[k - 1 :])
        return mix(key[at]), at


def map_texts(
    frame: DataFrame, column: str, make: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``make(rows, bytes, boundaries)`` to blocks of whole texts, in Arrow batches on the executors."""
    send_code(frame.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(batch.schema.get_field_index(column)))
            for a, b in blocks(bounds):
                yield make(batch.slice(a, b - a), data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])

    return frame.mapInArrow(run, schema)


def send_code(spark: SparkSession) -> None:
    """Let executors import this package."""
    ship_package(spark, payledger)
