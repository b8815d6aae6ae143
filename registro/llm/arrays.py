"""Small numpy and Arrow helpers that run inside Spark tasks: words and windows
of a text as 64-bit hashes, and list columns built without Python loops."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

U64 = np.uint64
BASE = U64(0x9E3779B97F4A7C15)
BASE_INVERSE = U64(pow(int(BASE), -1, 1 << 64))
# Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = b" \t\n\x0b\x0c\r"

# Bytes of a long text that are hashed at a time.
PIECE = 1 << 21
# Bytes of rows that a step on batches gets at a time.
PART = 1 << 20

IS_WORD = np.ones(256, bool)
IS_WORD[list(SEPARATORS)] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> U64(31))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(29)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(32)
    return x


BYTE_VALUE = mix(np.arange(1, 257, dtype=U64))
LOWER_VALUE = BYTE_VALUE.copy()
LOWER_VALUE[65:91] = BYTE_VALUE[97:123]


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, U64)
    out[0] = 1
    return np.cumprod(out, dtype=U64)


def powers(base: U64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    return _powers(int(base), max(16, n.bit_length()))[:n]


def prefix_hash(raw: np.ndarray, values: np.ndarray = BYTE_VALUE) -> np.ndarray:
    """Running polynomial hash; ``out[i]`` covers ``raw[:i]``."""
    out = np.zeros(len(raw) + 1, U64)
    np.cumsum(values[raw] * powers(BASE, len(raw)), dtype=U64, out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``raw[start:end]`` that don't depend on where the span lies."""
    return mix((prefix[ends] - prefix[starts]) * powers(BASE_INVERSE, len(prefix))[starts])


def window_hashes(raw: np.ndarray, width: int) -> np.ndarray:
    """Hash of every window of ``width`` bytes, by start."""
    n = len(raw) - width + 1
    if n <= 0:
        return np.zeros(0, U64)
    prefix = prefix_hash(raw)
    return mix((prefix[width:] - prefix[:n]) * powers(BASE_INVERSE, n))


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that aren't white space."""
    edge = np.diff(np.concatenate(([False], IS_WORD[raw], [False])).astype(np.int8))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def word_hashes(raw: np.ndarray, ignore_case: bool = False) -> np.ndarray:
    """One hash for each word; ``ignore_case`` folds A-Z only.  A very long text is
    hashed in pieces cut at white space."""
    values = LOWER_VALUE if ignore_case else BYTE_VALUE
    found, at = [], 0
    while at < len(raw) or not found:
        end = at + PIECE
        while end < len(raw) and IS_WORD[raw[end]]:
            gap = np.flatnonzero(~IS_WORD[raw[end : end + PIECE]])
            end += int(gap[0]) if len(gap) else PIECE
        piece = raw[at:end]
        found.append(span_hashes(prefix_hash(piece, values), *word_spans(piece)))
        at = end
    return np.concatenate(found)


def ngram_hashes(items: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive items, by start."""
    m = len(items) - n + 1
    if m <= 0:
        return np.zeros(0, U64)
    out = np.zeros(m, U64)
    for i in range(n):
        out = out * BASE + items[i : i + m]
    return mix(out)


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling."""
    n = len(x) - width + 1
    if n <= 0:
        return x[:0]
    done = 1
    while done * 2 <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[:n], x[width - done : width - done + n])


def run_bounds(x: np.ndarray) -> np.ndarray:
    """Starts of runs of equal values, and the length of ``x`` at the end."""
    if not len(x):
        return np.zeros(1, np.int64)
    return np.concatenate(([0], np.flatnonzero(x[1:] != x[:-1]) + 1, [len(x)]))


def texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text; null counts as empty."""
    array = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string())
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
    data = array.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    valid = array.is_valid().to_numpy(zero_copy_only=False)
    for i, ok in enumerate(valid):
        yield data[offsets[i] : offsets[i + 1]] if ok else data[:0]


def give_memory_back() -> None:
    """Return what this Python worker has freed to the system, since it may sit idle beside
    stages that run in the JVM."""
    pa.default_memory_pool().release_unused()
    # Arrow's pool doesn't hold numpy's arrays.  Where the C library can't do this, they stay.
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def _parts(batches: Batches) -> Batches:
    """The same rows in batches of about ``PART`` bytes; a longer row is one by itself."""
    for batch in batches:
        rows = max(1, batch.num_rows * PART // max(1, batch.nbytes))
        for at in range(0, max(1, batch.num_rows), rows):
            yield batch.slice(at, rows)


def frugal(step: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``step`` for ``mapInArrow``.  It gets a small part of Spark's batches at a time, so that
    what it makes of them stays small too, here and where Spark reads it.  Its worker gives
    memory back when a task is through."""

    def run(batches: Batches) -> Batches:
        yield from step(_parts(batches))
        give_memory_back()

    return run


def frugal_groups(step: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """``step`` for ``applyInArrow``; its worker gives memory back after each group."""

    def run(table: pa.Table) -> pa.Table:
        found = step(table)
        give_memory_back()
        return found

    return run


def column(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """A numeric column without nulls as numpy."""
    found = batch.column(name)
    found = found.combine_chunks() if isinstance(found, pa.ChunkedArray) else found
    return found.to_numpy(zero_copy_only=False)


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A list column: entry i is ``values[bounds[i]:bounds[i+1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def flat(table: pa.RecordBatch | pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column without null lists, and each list's length."""
    found = table.column(name)
    found = found.combine_chunks() if isinstance(found, pa.ChunkedArray) else found
    if isinstance(found, pa.ChunkedArray):
        found = pa.concat_arrays(found.chunks) if found.num_chunks else pa.array([], found.type)
    return found.flatten().to_numpy(zero_copy_only=False), found.value_lengths().to_numpy(zero_copy_only=False)
