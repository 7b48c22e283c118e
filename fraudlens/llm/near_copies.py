"""Near-duplicate documents: an exact similarity join over word shingles.

1. A document becomes the set of its word shingles. Documents with equal sets
   are one node from here on, named by the set's digest.
2. Sets send signatures (``similar_sets``) that similar sets must share. Among
   the sets with one signature the smallest digest is the hub, and all others
   become members of that hub's group: linear in the sets, not in their pairs.
   Two similar sets share a signature, so they meet in the group of its hub.
3. A group's sets are compared exactly, as one product of incidence matrices,
   in blocks of bounded size, each with the hub. Each block returns a spanning
   set of its links. Sets that links connect with the hub are in one class
   already; only the others of a large group are then compared with all blocks,
   so a group of copies costs as much as it has sets.
4. Connected components of the links give each document its class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.components import connected_components
from fraudlens.llm.packed import binaries, groups, pack, text_bytes, unpack
from fraudlens.llm.similar_sets import signatures
from fraudlens.llm.text import Texts, chunks, mix, window_starts, windows, words
from fraudlens.session import work_dir

GROUP_BYTES = 16 << 20  # of text whose signatures meet in one task at most, on average
BLOCK = 1024  # sets of one group compared at once with as many others
COLUMNS = 4096
PART_BITS = 32768  # of one of Spark's bitmaps
MARKS = 256 * PART_BITS
SENT = "bucket int, hashes binary, sets binary, counts binary, docs binary, sizes binary, digests binary"
FOUND = "doc_id bigint, n_shingles bigint, digest bigint, hub bigint"
COMPARED = "left bigint, right bigint, hub bigint, apart bigint"


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, their bounds, and a digest of each set.

    A-Z count as a-z. A text with fewer than ``size`` words has its whole word
    sequence as one shingle; one without words has an empty set.
    """
    w = words(texts.lowered())
    at = window_starts(w.bounds, size)
    hashes = windows(w.hashes, size)[at]
    owner = np.searchsorted(w.bounds, at, side="right") - 1
    counts = np.diff(w.bounds)
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            hashes = np.append(hashes, windows(w.hashes, n)[w.bounds[short]])
            owner = np.append(owner, short)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
    hashes, owner = hashes[fresh], owner[fresh]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes, np.uint64(5)))])
    digests = mix(sums[bounds[1:]] - sums[bounds[:-1]], np.diff(bounds).astype(np.uint64))
    return hashes, bounds, digests.view(np.int64)


def _roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that links connect it with; sets link at ``percent`` similarity."""
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = count > 1
    number = np.cumsum(shared) - 1
    held = shared[column]
    row, column = row[held], number[column[held]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    total = int(shared.sum())
    for start in range(0, total, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        part = np.zeros((len(sets), min(COLUMNS, total - start)), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += part @ part.T
    linked = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - common.astype(np.int64))
    roots, open_ = np.arange(len(sets)), np.ones(len(sets), bool)
    for i in range(len(sets)):
        if open_[i]:
            open_[i] = False
            edge = linked[i] & open_
            while edge.any():
                new = np.flatnonzero(edge)
                open_[new] = False
                roots[new] = i
                edge = linked[new].any(axis=0) & open_
    return roots


def _short(hashes: np.ndarray) -> bytes:
    """The upper 48 bits of each hash, enough to tell the shingles of a block apart."""
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:]).tobytes()


def _long(raw: bytes) -> np.ndarray:
    out = np.zeros((len(raw) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(raw, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _place() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))


def _marks(ids: DataFrame) -> np.ndarray:
    """A table of ``MARKS`` bits in which the place of every id is set.

    Its size is fixed, so it can go to every task. With very many ids it lets
    more documents pass than needed, but never too few.
    """
    place = _place() + 1
    parts = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((MARKS // PART_BITS, PART_BITS), bool)
    for row in parts.collect():
        out[row.part - 1] = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
    return out.ravel()


def group_count(docs: DataFrame) -> int:
    """Groups that signatures are dealt into: one for each shuffle partition, and more where the text needs them."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(8, partitions, text_bytes(docs) // GROUP_BYTES + 1)


def near_copies(docs: DataFrame, percent: int = 80, shingle: int = 5) -> DataFrame:
    """Classes of documents that chains of similar pairs connect.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Two documents
    link when their shingle sets' Jaccard similarity is at least ``percent``
    hundredths. Null, empty and blank texts have an empty set and link with
    nothing. Rows without an id link with nothing and have a null class. Repeated
    rows give repeated results.

    Returns doc_id, n_shingles (distinct shingles) and component_id, the smallest
    id of the class; a document without links is its own class.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    buckets = group_count(docs)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for batch in batches:
            for texts in chunks(batch.column("text")):
                elements, bounds, digests = shingle_sets(texts, shingle)
                ids = batch.column("doc_id").slice(texts.first, len(texts))
                # Equal sets sign once.
                once = np.zeros(len(texts), bool)
                once[np.unique(digests, return_index=True)[1]] = True
                hashes, owner = signatures(elements, bounds, percent)
                hashes, owner = hashes[once[owner]], owner[once[owner]]
                by_set = np.argsort(owner, kind="stable")
                hashes, owner = hashes[by_set], owner[by_set]
                rows = []
                turn = (turn + 1 + len(texts)) % buckets
                # The documents themselves travel in a row of their own, to each group in turn.
                none = np.zeros(0, np.int64)
                for b, i in [*groups(((hashes >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64), buckets), (turn, none)]:
                    own, counts = np.unique(owner[i], return_counts=True)
                    rows.append({"bucket": b, "hashes": pack(hashes[i]), "sets": pack(digests[own]), "counts": pack(counts)})
                known = np.array(ids.is_valid())
                plain = ids.fill_null(0).to_numpy()
                rows[-1] |= {"docs": pack(plain), "sizes": pack(np.where(known, np.diff(bounds), -1 - np.diff(bounds))), "digests": pack(digests)}
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("bucket", pa.int32()), *((n, pa.binary()) for n in ("hashes", "sets", "counts", "docs", "sizes", "digests"))])

    def meet(table: pa.Table) -> pa.Table:
        hashes = np.concatenate([unpack(x, np.uint64) for x in binaries(table, "hashes")])
        counts = np.concatenate([unpack(x) for x in binaries(table, "counts")])
        sets = np.repeat(np.concatenate([unpack(x) for x in binaries(table, "sets")]), counts)
        order = np.lexsort((sets, hashes))
        hashes, sets = hashes[order], sets[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
        hub = np.repeat(sets[first], np.diff(np.append(first, len(hashes))))
        apart = hub != sets
        pairs = np.unique(np.stack([hub[apart], sets[apart]], axis=1), axis=0)
        own = table.filter(table.column("docs").is_valid())
        empty = np.zeros(0, np.int64)
        ids, sizes, digests = (np.concatenate([empty, *(unpack(x) for x in binaries(own, c))]) for c in ("docs", "sizes", "digests"))
        gap, more = pa.nulls(len(pairs), pa.int64()), pa.nulls(len(ids), pa.int64())
        return pa.table(
            {
                "doc_id": pa.chunked_array([pa.array(ids, mask=sizes < 0), gap]),
                "n_shingles": pa.chunked_array([pa.array(np.where(sizes < 0, -1 - sizes, sizes)), gap]),
                "digest": pa.chunked_array([pa.array(digests), pa.array(pairs[:, 1])]),
                "hub": pa.chunked_array([more, pa.array(pairs[:, 0])]),
            }
        )

    folder = work_dir(spark, "near-copies")
    docs.mapInArrow(sign, SENT).groupBy("bucket").applyInArrow(meet, FOUND).write.parquet(f"{folder}/found")
    found = spark.read.schema(FOUND).parquet(f"{folder}/found")
    known = found.where("hub is null").drop("hub")
    # One document stands for each set.
    first = known.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
    members = found.where("hub is not null").select("hub", "digest").distinct()
    sizes = members.groupBy("hub").agg((F.floor((F.count("*") + 1) / BLOCK) + 1).cast("int").alias("blocks"))
    members = members.unionByName(members.select("hub", F.col("hub").alias("digest")).distinct())
    members.join(sizes, "hub").join(first, "digest").write.parquet(f"{folder}/members")
    members = spark.read.schema("digest bigint, hub bigint, blocks int, first bigint").parquet(f"{folder}/members")

    def with_sets(placed: DataFrame) -> DataFrame:
        """Add its elements to each set, from the text of the document that stands for it."""
        marks = _marks(placed.select(F.col("first").alias("doc_id")).distinct())

        def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.filter(pa.array(marks[batch.column("place").to_numpy()]))
                for texts in chunks(batch.column("text")):
                    elements, bounds, digests = shingle_sets(texts, shingle)
                    packed = [_short(elements[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                    ids = batch.column("doc_id").slice(texts.first, len(texts))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(digests), pa.array(packed, pa.binary())], ["first", "digest", "elements"])

        known_ids = docs.where("doc_id is not null").select("doc_id", "text", _place().alias("place"))
        return placed.join(known_ids.mapInArrow(read_sets, "first bigint, digest bigint, elements binary"), ["first", "digest"])

    def compare(table: pa.Table) -> pa.Table:
        """Links between the documents of a block; with more blocks to come also the sets that none connects with the hub."""
        digests, at = np.unique(table.column("digest").to_numpy(), return_index=True)
        ids, elements = table.column("first").to_numpy()[at], table.column("elements")
        roots = _roots([_long(elements[int(i)].as_py()) for i in at], percent)
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        hub = table.column("hub")[0].as_py()
        final = table.column("blocks")[0].as_py() == 1 or "q" in table.column_names
        apart = digests[:0] if final else digests[~np.isin(roots, roots[digests == hub])]
        gap, more = pa.nulls(len(apart), pa.int64()), pa.nulls(len(linked), pa.int64())
        columns = [[pa.array(ids[roots[linked]]), gap], [pa.array(ids[linked]), gap], [more, pa.array(np.full(len(apart), hub))], [more, pa.array(apart)]]
        return pa.table([pa.chunked_array(c, pa.int64()) for c in columns], ["left", "right", "hub", "apart"])

    def all_of(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    def one_of(count: str) -> Column:
        return F.pmod(F.xxhash64("digest"), F.col(count)).cast("int")

    is_hub = F.col("hub") == F.col("digest")
    placed = members.where(~is_hub).withColumn("p", one_of("blocks")).unionByName(members.where(is_hub).withColumn("p", all_of("blocks")))
    with_sets(placed).groupBy("hub", "p").applyInArrow(compare, COMPARED).write.parquet(f"{folder}/compared-0")
    compared = spark.read.schema(COMPARED).parquet(f"{folder}/compared-0")
    links = compared.where("left is not null").select("left", "right")
    # Sets apart from the hub may link with sets of other blocks.
    apart = compared.where("apart is not null").select("hub", F.col("apart").alias("digest"))
    apart = apart.join(members, ["hub", "digest"])
    if not apart.isEmpty():
        turns = apart.groupBy("hub").agg((F.floor(F.count("*") / BLOCK) + 1).cast("int").alias("turns"))
        others = members.join(turns, "hub").withColumn("p", one_of("blocks")).withColumn("q", all_of("turns"))
        apart = apart.join(turns, "hub").withColumn("q", one_of("turns")).withColumn("p", all_of("blocks"))
        with_sets(apart.unionByName(others)).groupBy("hub", "p", "q").applyInArrow(compare, COMPARED).write.parquet(f"{folder}/compared-1")
        more = spark.read.schema(COMPARED).parquet(f"{folder}/compared-1")
        links = links.unionByName(more.where("left is not null").select("left", "right"))
    classes = connected_components(links).select(F.col("node").alias("first"), "component")
    classes = first.join(classes, "first", "left").select("digest", F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("doc_id").isNull(), None).otherwise(F.coalesce("component", "doc_id"))
    return known.join(classes, "digest", "left").select("doc_id", "n_shingles", component.alias("component_id"))
