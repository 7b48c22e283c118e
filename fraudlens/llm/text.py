"""Vectorised word handling over the UTF-8 bytes of Arrow string batches.

The operators of this package that run inside Spark tasks read a batch of
texts as one byte buffer. Words, lines and word windows are positions in that
buffer, and every word gets a 64-bit hash, so counting, comparing and sorting
are array operations without a Python object per word.

A word is a run of bytes other than space and the control characters tab,
newline, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# Bytes of text handled at once; bounds the memory of a task's arrays.
CHUNK_BYTES = 3 << 20
# Words longer than this many bytes are hashed one at a time.
LONG_WORD = 128

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_A = np.uint64(0x9E3779B97F4A7C15)
_B = np.uint64(0xD6E8FEB86659FD93)
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """An order-dependent 64-bit hash of two hashes, element by element."""
    x = a * _A
    x ^= x >> np.uint64(32)
    x += b
    x *= _B
    x ^= x >> np.uint64(29)
    return x


@dataclass
class Texts:
    """Texts of one chunk: ``data[starts[i]:ends[i]]`` are the bytes of row ``first + i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.starts)

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case."""
        upper = (self.data - np.uint8(65)) < np.uint8(26)
        return Texts(self.data + upper.astype(np.uint8) * np.uint8(32), self.starts, self.ends, self.first)


@dataclass
class Words:
    """Words of a chunk: byte spans, 64-bit hashes, and for text ``i`` the word range ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def owner(self) -> np.ndarray:
        """For each word the index of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


# GNU's allocator keeps freed memory unless asked; others have no such call.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Give back what earlier chunks no longer use: Python workers outlive their tasks, and share an executor's memory."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Split a string column into chunks of about ``limit`` bytes; nulls are empty texts, no text is cut."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = min(n, max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1))
        base = offsets[i]
        release_memory()
        yield Texts(data[base : offsets[j]], offsets[i:j] - base, offsets[i + 1 : j + 1] - base, i)
        i = j


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    sizes = ends - starts
    out = mix(sizes.astype(np.uint64), _A)
    long = np.flatnonzero(sizes > LONG_WORD)
    todo, at, left = np.arange(len(starts)), starts.copy(), sizes.copy()
    if len(long):
        left[long] = 0
    todo = np.flatnonzero(left > 0)
    at, left = at[todo], left[todo]
    everything = len(todo) == len(starts)
    while len(todo):
        lane = lanes[at] & _MASKS[np.minimum(left, 8)]
        if everything:
            out = mix(out, lane)
        else:
            out[todo] = mix(out[todo], lane)
        more = left > 8
        todo, at, left, everything = todo[more], at[more] + 8, left[more] - 8, False
    for i in long:
        out[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]].tobytes())
    return out


def words(texts: Texts) -> Words:
    """Words of every text, in order."""
    data = texts.data
    inside = ~_SPACE[data]
    fresh = np.ones(len(data) + 1, dtype=bool)  # positions that no word may run into from the left
    fresh[1:-1] = ~inside[:-1]
    fresh[texts.starts] = True
    fresh[texts.ends] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    closing = np.ones(len(data), dtype=bool)
    closing[:-1] = ~inside[1:]
    closing |= fresh[1:] & inside
    ends = np.flatnonzero(inside & closing) + 1
    bounds = np.append(np.searchsorted(starts, texts.starts), len(starts))
    return Words(starts, ends, span_hashes(data, starts, ends), bounds)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive hashes; entry ``i`` covers ``i`` to ``i + size - 1``.

    Entries whose window would run past the end are left out. Windows are built
    by doubling, so a long window costs a handful of array operations.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    span, out = 1, hashes
    while span * 2 <= size:
        out = mix(out[:-span], out[span:])
        span *= 2
    if span < size:
        out = mix(out[:n], out[size - span :][:n])
    return mix(out[:n], np.uint64(size))


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Positions where a window of ``size`` words lies within one text."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    return ragged(bounds[:-1], counts)


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` (``counts[i]`` values) for every ``i``, one after another."""
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(total)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur more than once, and is this occurrence a later one."""
    order = np.argsort(keys, kind="stable")
    k = keys[order]
    same = np.zeros(len(k) + 1, dtype=bool)
    same[1:-1] = k[1:] == k[:-1]
    many, later = np.empty(len(k), bool), np.empty(len(k), bool)
    many[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return many, later


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Marks the positions that a window of ``size`` beginning at one of ``starts`` covers."""
    edge = np.zeros(total + 1, np.int32)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.minimum(starts + size, total), -1)
    return np.cumsum(edge[:-1]) > 0
