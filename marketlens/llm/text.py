"""Words of a text as 64-bit keys, and keys of runs of consecutive words.

Words are the runs of bytes between ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return), which is what ``bytes.split`` gives.
Equal words get equal keys on every machine."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Distinct words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 50_000


class WordKeys(dict):
    """Word -> 64-bit key, remembering recent words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        key = self[word] = xxhash.xxh3_64_intdigest(word)
        return key

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One key from two, depending on their order."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(31)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def window_keys(keys: np.ndarray, size: int) -> np.ndarray:
    """Keys of all runs of ``size`` consecutive items, by doubling."""
    n = len(keys) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, covered, span, step = None, 0, keys, 1
    while True:
        if size & step:
            out = span if out is None else mix(out[: len(keys) - covered - step + 1], span[covered:])
            covered += step
        if covered == size:
            return out[:n]
        span = mix(span[:-step], span[step:])
        step *= 2


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in one of the half-open runs from ``starts`` to ``ends``."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(np.minimum(ends, n), minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


def as_bytes(column: pa.ChunkedArray | pa.Array) -> list[bytes | None]:
    """UTF-8 bytes of a string column."""
    return pc.cast(column, pa.binary()).to_pylist()


def give_back() -> None:
    """Return freed memory to the system, which reused Python workers would keep from task to task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``most`` bytes in each."""
    give_back()
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
    give_back()
