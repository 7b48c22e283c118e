"""Remove long word sequences that an earlier document already holds.

Recompression finds them. Every document starts as its sequence of word names.
A round first replaces each run of one name by a new name, then each pair whose
first name is in one half of the name space and whose second is in the other.
A new name is the hash of what it replaces, so the same words get the same
name in every document. After a few rounds a name stands for several words,
and a sequence that two documents share has the same names in both, but for
those near its edges.

1. Names that occur in one document only show where nothing long is repeated:
   every symbol carries the range of words that its making depended on, and a
   window around that range cannot occur elsewhere.
2. The windows that remain are verified by their own hash, and the smallest
   document id of each hash is found.
3. Words under windows that a smaller id also has are removed.

All three steps group documents into the same slices, so the text is shuffled
once. Hashes are compared within a slice before they are sent: a slice sends a
hash for one document only, which keeps a passage that very many documents
share from piling up in one task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.packed import binaries, groups, in_slices, pack, pack_rising, unpack, unpack_rising
from fraudlens.llm.text import Texts, Words, chunks, covered, mix, ragged, window_starts, windows, words

ROUNDS = 4
NO_ID = (1 << 63) - 1
_RIGHT = np.uint64(1 << 40)  # the bit that deals names into left and right halves
_SENT = np.uint64(1 << 41)  # names with this bit are compared across documents; the others are not needed

HASHES = "bucket int, slice int, docs binary, places binary, hashes binary"
PLACES = "slice int, docs binary, places binary"


def symbols(hashes: np.ndarray, bounds: np.ndarray, window: int, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names after ``rounds`` rounds, and the first and last word that each one's making depended on.

    Only names whose making fits into a window within one text are returned,
    and of these the half that is compared. No two begin at the same word.
    """
    name = hashes
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    low = np.arange(len(name), dtype=np.int32)
    high = low
    for _ in range(rounds):
        for pairs in (False, True):
            if len(name) < 2:
                break
            together = text[1:] == text[:-1]
            if pairs:
                right = (name & _RIGHT) != 0
                joined = together & ~right[:-1] & right[1:]
            else:
                joined = together & (name[1:] == name[:-1])
            # A symbol is as it is because of its neighbours: it now depends on all that they depend on.
            wide_low, wide_high = low.copy(), high.copy()
            wide_low[1:] = np.where(together, low[:-1], low[1:] - 1)
            wide_low[0] = low[0] - 1
            wide_high[:-1] = np.where(together, high[1:], high[:-1] + 1)
            wide_high[-1] = high[-1] + 1
            head = np.append(True, ~joined)
            at = np.flatnonzero(head)
            last = np.append(at[1:], len(name)) - 1
            fresh = name[at]
            many = np.flatnonzero(last > at)
            if pairs:
                fresh[many] = mix(fresh[many], name[last[many]])
            else:
                fresh[many] = mix(fresh[many], (last - at)[many].astype(np.uint64))
            name, text, low, high = fresh, text[at], wide_low[at], wide_high[last]
    use = np.flatnonzero(((name & _SENT) != 0) & (high - low < window) & (low >= bounds[text]) & (high < bounds[text + 1]))
    return name[use], low[use].astype(np.int64), high[use].astype(np.int64)


def _slice(table: pa.Table) -> tuple[np.ndarray, Texts, Words, pa.Array]:
    """A slice's ids, texts and words in an order that does not depend on how rows arrived, and that order."""
    ids = table.column("doc_id").fill_null(NO_ID)
    order = pc.sort_indices(pa.table({"id": ids, "text": table.column("text")}), [("id", "ascending"), ("text", "ascending")])
    texts = next(chunks(table.column("text").take(order), NO_ID >> 1))
    return ids.take(order).to_numpy(), texts, words(texts), order


def _places(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and where the words of each begin: rows of one id count on."""
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    return ids[first], bounds[first]


def _send(hashes: np.ndarray, docs: np.ndarray, places: np.ndarray, buckets: int, own: int) -> pa.Table:
    """One row per bucket of hashes, with the document and word place of each."""
    bucket = ((hashes >> np.uint64(42)) % np.uint64(buckets)).astype(np.int64)
    rows = groups(bucket, buckets)
    return pa.table(
        {
            "bucket": pa.array([b for b, _ in rows], pa.int32()),
            "slice": pa.array([own] * len(rows), pa.int32()),
            "docs": pa.array([pack_rising(docs[i]) for _, i in rows], pa.binary()),
            "places": pa.array([pack(places[i]) for _, i in rows], pa.binary()),
            "hashes": pa.array([pack(hashes[i]) for _, i in rows], pa.binary()),
        }
    )


def _received(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Everything sent to a bucket, sorted by hash and document, with the slices it came from; and where each hash begins."""
    docs = [unpack_rising(x) for x in binaries(table, "docs")]
    places = np.concatenate([unpack(x) for x in binaries(table, "places")])
    hashes = np.concatenate([unpack(x, np.uint64) for x in binaries(table, "hashes")])
    slices = np.repeat(table.column("slice").to_numpy(), [len(x) for x in docs])
    docs = np.concatenate(docs)
    order = np.lexsort((docs, hashes))
    hashes = hashes[order]
    first = np.append(True, hashes[1:] != hashes[:-1])
    return docs[order], places[order], slices[order], hashes, np.flatnonzero(first)


def _answer(slices: np.ndarray, docs: np.ndarray, places: np.ndarray) -> pa.Table:
    """Places sent back to their slices."""
    order = np.lexsort((docs, slices))
    slices, docs, places = slices[order], docs[order], places[order]
    at = np.flatnonzero(np.append(True, slices[1:] != slices[:-1])) if len(slices) else np.zeros(0, np.int64)
    spans = list(zip(at.tolist(), [*at[1:].tolist(), len(slices)], strict=False))
    return pa.table(
        {
            "slice": pa.array([int(slices[a]) for a, _ in spans], pa.int32()),
            "docs": pa.array([pack_rising(docs[a:b]) for a, b in spans], pa.binary()),
            "places": pa.array([pack(places[a:b]) for a, b in spans], pa.binary()),
        }
    )


def _marked(table: pa.Table, ids: np.ndarray, begins: np.ndarray, total: int) -> np.ndarray:
    """The slice's word places that answers name."""
    marks = np.zeros(total + 1, bool)
    for docs, places in zip(binaries(table, "docs"), binaries(table, "places"), strict=True):
        marks[begins[np.searchsorted(ids, unpack_rising(docs))] + unpack(places)] = True
    return marks


def remove_repeats(docs: DataFrame, window: int = 50, keep_columns: bool = False) -> DataFrame:
    """Remove every word under a ``window``-word sequence that a document with a smaller id also has.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    compared unchanged and windows are judged on the input. Null and empty
    texts have no words. Rows that share an id do not affect each other; rows
    without an id come after all others. An empty table gives no rows.

    Returns doc_id, n_words, n_removed and kept_sha256, the digest of the kept
    words joined by one space. With ``keep_columns`` it returns the columns of
    ``docs`` instead, where a text that lost words is the kept ones joined so, and
    documents that lost every word are left out.
    """
    sliced, count = in_slices(docs, keep_columns)

    def name_parts(table: pa.Table) -> pa.Table:
        ids, _, w, _ = _slice(table)
        owners, begins = _places(ids, w.bounds)
        names, low, _ = symbols(w.hashes, w.bounds, window)
        owner = np.searchsorted(begins, low, side="right") - 1
        # One document speaks for the slice; a name that several have here is marked by a repeated entry of another.
        order = np.lexsort((owner, names))
        n, o = names[order], owner[order]
        same = n[1:] == n[:-1]
        start = np.append(True, ~same)[: len(n)]
        lead = o[np.flatnonzero(start)][np.cumsum(start) - 1]
        other = o != lead
        extra = other & np.append(True, ~(other[:-1] & same))[: len(n)]
        keep = np.sort(order[~other | extra])
        keep = keep[np.argsort(owner[keep], kind="stable")]
        return _send(names[keep], owners[owner[keep]], low[keep] - begins[owner[keep]], count, table.column("slice")[0].as_py())

    def single_names(table: pa.Table) -> pa.Table:
        docs, places, slices, hashes, first = _received(table)
        last = np.append(first[1:], len(hashes)) - 1
        alone = np.repeat(docs[first] == docs[last], last - first + 1)
        return _answer(slices[alone], docs[alone], places[alone])

    def open_windows(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, _, w, _ = _slice(left)
        owners, begins = _places(ids, w.bounds)
        total = len(w.hashes)
        _, low, high = symbols(w.hashes, w.bounds, window)
        shut = np.flatnonzero(_marked(right, owners, begins, total)[low])
        edge = np.zeros(total + 2, np.int32)
        np.add.at(edge, np.maximum(high[shut] - window + 1, 0), 1)
        np.add.at(edge, low[shut] + 1, -1)
        at = window_starts(w.bounds, window)
        at = at[np.cumsum(edge)[at] == 0]
        hashes = windows(w.hashes, window)[at]
        owner = np.searchsorted(begins, at, side="right") - 1
        order = np.lexsort((owner, hashes))
        h, o = hashes[order], owner[order]
        start = np.append(True, h[1:] != h[:-1])[: len(h)]
        lead = o[np.flatnonzero(start)][np.cumsum(start) - 1] if len(o) else o
        known = o != lead
        # Windows that a smaller id of this slice has need no further look: they go as they are, under hash 0.
        lost, asked = np.sort(order[known]), np.sort(order[~known])
        own = left.column("slice")[0].as_py()
        place = at - begins[owner]
        sent = _send(hashes[asked], owners[owner[asked]], place[asked], count, own)
        if len(lost):
            row = {"bucket": [own % count], "slice": [own], "docs": [pack_rising(owners[owner[lost]])], "places": [pack(place[lost])], "hashes": [b""]}
            sent = pa.concat_tables([sent, pa.table(row, schema=sent.schema)])
        return sent

    def repeated_windows(table: pa.Table) -> pa.Table:
        settled = pc.equal(pc.binary_length(table.column("hashes")), 0)
        known = table.filter(settled).select(["slice", "docs", "places"])
        table = table.filter(pc.invert(settled))
        if not len(table):
            return known
        docs, places, slices, hashes, first = _received(table)
        smallest = np.repeat(docs[first], np.diff(np.append(first, len(hashes))))
        later = docs > smallest
        return pa.concat_tables([known, _answer(slices[later], docs[later], places[later])])

    def cut_out(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, texts, w, order = _slice(left)
        owners, begins = _places(ids, w.bounds)
        total = len(w.hashes)
        gone = covered(np.flatnonzero(_marked(right, owners, begins, total)), window, total)
        removed = np.concatenate([[0], np.cumsum(gone)])[w.bounds]
        kept = np.flatnonzero(~gone)
        sizes = w.ends[kept] - w.starts[kept] + 1
        ends = np.concatenate([[0], np.cumsum(sizes)])
        padded = np.append(texts.data, np.uint8(32))
        joined = np.empty(ends[-1], np.uint8)
        step = 1 << 18
        for a in range(0, len(kept), step):
            b = min(a + step, len(kept))
            joined[ends[a] : ends[b]] = padded[ragged(w.starts[kept[a:b]], sizes[a:b])]
        joined[ends[1:] - 1] = 32
        raw = memoryview(joined.tobytes())
        spans = ends[np.searchsorted(kept, w.bounds)].tolist()
        parts = [raw[a : max(a, b - 1)] for a, b in zip(spans[:-1], spans[1:], strict=True)]
        n_removed = np.diff(removed)
        out = {
            "doc_id": pa.array(ids, mask=ids == NO_ID),
            "n_words": pa.array(np.diff(w.bounds)),
            "n_removed": pa.array(n_removed, pa.int64()),
            "kept_sha256": pa.array([hashlib.sha256(p).hexdigest() for p in parts]),
        }
        if keep_columns:
            raw = memoryview(texts.data.tobytes())
            whole = zip(texts.starts.tolist(), texts.ends.tolist(), parts, n_removed.tolist(), strict=True)
            shorter = [str(p if n else raw[a:b], "utf-8") for a, b, p, n in whole]
            some = pa.array((n_removed == 0) | (n_removed < np.diff(w.bounds)))
            missing = left.column("text").take(order).is_null().combine_chunks()
            text = pc.if_else(missing, None, pa.array(shorter, pa.string()))
            return pa.table({"doc_id": out["doc_id"], "text": text, "rest": left.column("rest").take(order)}).filter(some)
        return pa.table(out)

    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    if keep_columns:
        schema = sliced.select("doc_id", "text", "rest").schema

    names = sliced.groupBy("slice").applyInArrow(name_parts, HASHES)
    single = names.groupBy("bucket").applyInArrow(single_names, PLACES)
    candidates = sliced.groupBy("slice").cogroup(single.groupBy("slice")).applyInArrow(open_windows, HASHES)
    repeats = candidates.groupBy("bucket").applyInArrow(repeated_windows, PLACES)
    kept = sliced.groupBy("slice").cogroup(repeats.groupBy("slice")).applyInArrow(cut_out, schema)
    if not keep_columns:
        return kept
    return kept.select(*(F.col(c if c in ("doc_id", "text") else f"rest.`{c}`").alias(c) for c in docs.columns))
