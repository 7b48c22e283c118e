"""Shuffle arrays instead of single values.

Operators that compare billions of hashes send them as packed byte columns:
one row per (task, bucket) holds all values of that bucket. Spark still deals
the rows out, sorts and recovers them; tasks sort and compare plain arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text that one group of documents holds at most, apart from a single longer text.
SLICE_BYTES = 6 << 20


def pack(values: np.ndarray) -> bytes:
    """Integers as bytes, in the smallest unsigned width that fits them all."""
    width = 8
    if len(values) and values.dtype != np.uint64:
        width = next(w for w in (1, 2, 4, 8) if w == 8 or (values.min() >= 0 and values.max() < 1 << (8 * w)))
    return bytes([width]) + values.astype(f"<i{width}" if width == 8 and values.dtype != np.uint64 else f"<u{width}").tobytes()


def unpack(raw: bytes, kind: type = np.int64) -> np.ndarray:
    """The integers of ``pack``."""
    width = raw[0]
    stored = np.dtype(f"<i{width}" if width == 8 and kind is np.int64 else f"<u{width}")
    return np.frombuffer(raw, stored, offset=1).astype(kind, copy=False)


def pack_rising(values: np.ndarray) -> bytes:
    """Non-decreasing signed integers, stored as their first value and differences."""
    if not len(values):
        return b""
    return int(values[0]).to_bytes(8, "little", signed=True) + pack(np.diff(values))


def unpack_rising(raw: bytes) -> np.ndarray:
    if not raw:
        return np.zeros(0, np.int64)
    return np.cumsum(np.concatenate([[int.from_bytes(raw[:8], "little", signed=True)], unpack(raw[8:])]))


def groups(keys: np.ndarray, count: int) -> list[tuple[int, np.ndarray]]:
    """The keys that occur, rising, each with the places that hold it; all are below ``count``."""
    order = np.argsort(keys.astype(np.uint16 if count <= 1 << 16 else np.int64), kind="stable")
    dealt = keys[order]
    first = np.flatnonzero(np.append(True, dealt[1:] != dealt[:-1])[: len(dealt)])
    return list(zip(dealt[first].tolist(), np.split(order, first[1:]), strict=False))


def binaries(table: pa.Table, name: str) -> list[bytes]:
    return table.column(name).to_pylist()


def text_bytes(docs: DataFrame) -> int:
    return int(docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0])


def in_slices(docs: DataFrame, keep: bool = False, limit: int = SLICE_BYTES) -> tuple[DataFrame, int]:
    """``doc_id``, ``text`` and a ``slice`` number that deals documents into groups of about ``limit`` bytes.

    With ``keep`` a struct ``rest`` holds all other columns. Rows without an id
    are dealt by their text.
    """
    count = text_bytes(docs) // limit + 1
    key = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(count)).cast("int")
    rest = [F.struct(F.lit(0).alias("_"), *(f"`{c}`" for c in docs.columns if c not in ("doc_id", "text"))).alias("rest")] if keep else []
    return docs.select("doc_id", "text", key.alias("slice"), *rest), count
