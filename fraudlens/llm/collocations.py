"""Mine collocations: phrases that occur far more often than their parts suggest.

Counting the text of every phrase of up to four words would send most documents
several times over, but few phrases are frequent. So sorted streams of hashes are counted:

1. Documents are dealt into slices. Every slice sends short hashes of its words and
   word pairs with their counts, and hears back which are frequent. Short hashes that
   clash can let a rare pair pass, but never stop a frequent one.
2. Longer phrases are frequent only if all their pairs are. What is left is counted by
   64-bit hashes, and one of the slices that hold a frequent phrase is asked for its text.
3. The frequent phrases form a count stream. It is merge-joined with itself in
   prefix order (by the first part of each phrase) and in suffix order (by the rest)
   for the counts of both parts, and for the counts of the phrases one word longer.
   Both sides are sorted, so no table of phrases has to fit into memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.packed import binaries, pack, text_bytes, unpack
from fraudlens.llm.text import Texts, Words, chunks, mix, ragged, span_hashes, words

SLICE_BYTES = 10 << 20  # text of one slice, apart from a single longer text
LONGEST = 4
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?\n\v\f\r"]] = True
SENT = "bucket int, slice int, keys binary, counts binary"
FREQUENT = "slice int, keys binary"
COUNTED = "slice int, keys binary, counts binary"
COUNTS = "lang string, phrase string, n bigint"


def pieces(texts: Texts) -> tuple[Words, np.ndarray]:
    """Words of the texts in lower case (A-Z), and for each the number of its piece: punctuation and line ends part pieces."""
    data = texts.lowered().data
    breaks = _BREAKS[data]
    data = np.where(breaks, np.uint8(10), data)
    w = words(Texts(data, texts.starts, texts.ends, texts.first))
    return w, np.cumsum(breaks)[w.starts] + w.owner() if len(w.starts) else np.zeros(0, np.int64)


@dataclass
class Slice:
    """A slice's words, and keys that tell its phrases apart."""

    texts: Texts
    words: Words
    piece: np.ndarray
    lang: pa.Array
    langs: np.ndarray  # hash of each text's language

    @staticmethod
    def read(table: pa.Table) -> Slice:
        texts = next(chunks(table.column("text"), 1 << 62))
        lang = table.column("lang").combine_chunks()
        names = next(chunks(lang, 1 << 62))
        return Slice(texts, *pieces(texts), lang, span_hashes(names.data, names.starts, names.ends))

    def phrases(self, longest: int, known: np.ndarray, settled: int, shift: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Size, first words and keys of the phrases that may be frequent.

        ``known`` has the shortened keys of all frequent phrases of up to ``settled``
        words; a longer one has to begin and end with a phrase that is left.
        """
        hashes, total = self.words.hashes, len(self.words.hashes)
        starts, keys = np.arange(total), mix(self.langs[self.words.owner()], hashes)
        shorter = np.ones(total, bool)
        for size in range(1, longest + 1):
            if size > 1:
                inside = starts + size - 1 < total
                starts, keys = starts[inside], keys[inside]
                inside = (self.piece[starts + size - 1] == self.piece[starts]) & shorter[starts + 1]
                starts, keys = starts[inside], keys[inside]
                keys = mix(keys, hashes[starts + size - 1])
            if size <= settled:
                frequent = _among(keys >> np.uint64(shift), known)
                starts, keys = starts[frequent], keys[frequent]
            shorter = np.zeros(total, bool)
            shorter[starts] = True
            yield size, starts, keys


def _among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys are in ``known``, which is sorted."""
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys if len(known) else np.zeros(len(keys), bool)


def _pack_sorted(keys: np.ndarray) -> bytes:
    """Rising keys as their differences, first all lowest bytes and last all highest ones, which are zero and compress to nothing."""
    return np.diff(keys, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_sorted(raw: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view("<u8").ravel())


def _phrases(texts: Texts, w: Words, starts: np.ndarray, size: int) -> pa.Array:
    """The words of each phrase, joined by one space."""
    ends = w.ends.copy()
    chosen = (starts[:, None] + np.arange(size)).ravel()
    sizes = ends[chosen] - w.starts[chosen] + 1
    sizes[size - 1 :: size] -= 1
    place = np.concatenate([[0], np.cumsum(sizes)])
    out = np.append(texts.lowered().data, np.uint8(32))[ragged(w.starts[chosen], sizes)]
    gaps = np.ones(len(chosen), bool)
    gaps[size - 1 :: size] = False
    out[place[1:][gaps] - 1] = 32
    offsets = place[::size].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """Occurrences of words and phrases of up to ``LONGEST`` words: lang, phrase, n.

    All with ``least`` occurrences or more in their language are there. The empty
    phrase counts all words of a language.
    """
    size = text_bytes(docs)
    count = size // SLICE_BYTES + 1
    shift = max(0, 56 - size.bit_length())  # keys grow with the text, so that few of them clash
    deal = F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int")
    sliced = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text", deal.alias("slice")).where("text != ''")

    def send(found: list[np.ndarray], own: int, shift: int = 0) -> pa.Table:
        keys, counts = np.unique(np.concatenate(found) >> np.uint64(shift), return_counts=True)
        # Keys are in order, so every bucket is one stretch; only buckets that occur are visited.
        bucket = ((keys << np.uint64(shift) >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(keys)])
        spans = list(zip(starts.tolist(), np.append(starts[1:], len(keys)).tolist(), strict=True))
        return pa.table(
            {
                "bucket": pa.array(bucket[starts].astype(np.int32)),
                "slice": pa.array(np.full(len(starts), own, np.int32)),
                "keys": pa.array([_pack_sorted(keys[a:b]) for a, b in spans], pa.binary()),
                "counts": pa.array([pack(counts[a:b]) for a, b in spans], pa.binary()),
            }
        )

    def received(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """The keys that every slice sent; and of all distinct keys the first place, the number at each place, and the total."""
        keys = [_unpack_sorted(k) for k in binaries(table, "keys")]
        _, first, number = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        counts = np.concatenate([unpack(c) for c in binaries(table, "counts")])
        total = np.zeros(len(first), np.int64)
        np.add.at(total, number, counts)
        return keys, first, number, total

    def heard(table: pa.Table) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *map(_unpack_sorted, binaries(table, "keys"))])

    def send_pairs(table: pa.Table) -> pa.Table:
        found = Slice.read(table).phrases(2, np.zeros(0, np.uint64), 0, shift)
        return send([keys for _, _, keys in found], table.column("slice")[0].as_py(), shift)

    def frequent_pairs(table: pa.Table) -> pa.Table:
        keys, _, number, total = received(table)
        enough = np.split(total[number] >= least, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"slice": table.column("slice"), "keys": pa.array([_pack_sorted(k[e]) for k, e in zip(keys, enough, strict=True)], pa.binary())})

    def send_phrases(left: pa.Table, right: pa.Table) -> pa.Table:
        found = Slice.read(left).phrases(LONGEST, np.sort(heard(right)), 2, shift)
        return send([keys for _, _, keys in found], left.column("slice")[0].as_py())

    def frequent_phrases(table: pa.Table) -> pa.Table:
        keys, first, _, total = received(table)
        first, total = first[total >= least], total[total >= least]
        # Each phrase goes back to the first slice that sent it, in the order of the keys.
        row = np.searchsorted(np.cumsum([len(k) for k in keys]), first, side="right")
        keys, rows = np.concatenate(keys)[first], np.unique(row)
        return pa.table(
            {
                "slice": table.column("slice").take(pa.array(rows)),
                "keys": pa.array([_pack_sorted(keys[row == r]) for r in rows], pa.binary()),
                "counts": pa.array([pack(total[row == r]) for r in rows], pa.binary()),
            }
        )

    def name_phrases(left: pa.Table, right: pa.Table) -> pa.Table:
        part, known = Slice.read(left), heard(right)
        order = np.argsort(known)
        known, total = known[order], np.concatenate([np.zeros(0, np.int64), *map(unpack, binaries(right, "counts"))])[order]
        # Every language's words together, under the empty phrase.
        _, first, number = np.unique(part.langs, return_index=True, return_inverse=True)
        words_in = np.bincount(number, np.diff(part.words.bounds), len(first)).astype(np.int64)
        out, owner = [(part.lang.take(pa.array(first)), pa.array([""] * len(first)), words_in)], part.words.owner()
        for size, starts, keys in part.phrases(LONGEST, known, 0, 0):
            asked = np.flatnonzero(_among(keys, known))
            keys, first = np.unique(keys[asked], return_index=True)
            chosen = starts[asked[first]]
            out.append((part.lang.take(pa.array(owner[chosen])), _phrases(part.texts, part.words, chosen, size), total[np.searchsorted(known, keys)]))
        columns = zip(*out, strict=True)
        return pa.table(
            {
                "lang": pa.chunked_array(next(columns), pa.string()),
                "phrase": pa.chunked_array(next(columns), pa.string()),
                "n": pa.chunked_array([pa.array(x, pa.int64()) for x in next(columns)]),
            }
        )

    slices = sliced.groupBy("slice")
    pairs = slices.applyInArrow(send_pairs, SENT).groupBy("bucket").applyInArrow(frequent_pairs, FREQUENT)
    sent = slices.cogroup(pairs.groupBy("slice")).applyInArrow(send_phrases, SENT)
    phrases = sent.groupBy("bucket").applyInArrow(frequent_phrases, COUNTED)
    counted = slices.cogroup(phrases.groupBy("slice")).applyInArrow(name_phrases, COUNTS)
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, folder: str, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of every language, strongest first.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored. Null
    texts are empty, a null language is ``und``. Repeated rows count as often as they come. An
    empty table gives no rows. ``folder`` is a new shared folder for the counts.

    A phrase of two to four words that occurs ``least`` times or more is scored by
    floor(2,000,000 * a / (l + r)) at its weakest cut: a, l and r are the occurrences of the
    phrase and of its two parts. It is dropped if ``covered`` percent of its
    occurrences lie in one longer phrase. Returns lang, rank, phrase, a, l, r, n
    (words of the language) and score; ties go to the more frequent phrase, then by text.
    """
    spark = docs.sparkSession
    count_phrases(docs, least).write.parquet(f"{folder}/counts")
    stream = spark.read.schema(COUNTS).parquet(f"{folder}/counts")
    phrases = stream.where("phrase != ''").withColumn("words", F.split("phrase", " "))
    phrases = phrases.withColumn("size", F.size("words")).withColumnRenamed("n", "a")
    candidates = phrases.where("size > 1")

    def part(start: int | str, length: str) -> F.Column:
        return F.array_join(F.slice("words", start if isinstance(start, int) else F.expr(start), F.expr(length)), " ")

    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, "k").alias("first"), part("k + 1", "size - k").alias("rest"))
    counts = stream.where("phrase != ''").hint("merge")
    in_prefix_order = cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"])
    in_suffix_order = in_prefix_order.join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
    # Products of counts may pass 64 bits; the difference to the remainder divides without rounding.
    over, under = (F.lit(2_000_000) * F.col("a").cast("decimal(31,0)")).cast("decimal(38,0)"), (F.col("l") + F.col("r")).cast("decimal(38,0)")
    score = ((over - over % under) / under).cast("bigint")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = in_suffix_order.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r")

    # A phrase in a much longer one is also in the phrases between them, which are at least as frequent: one word more is enough to look at.
    longer = candidates.where("size > 2").select("lang", "a", F.explode(F.array(part(1, "size - 1"), part(2, "size - 1"))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    kept = scored.join(longer.hint("merge"), ["lang", "phrase"], "left").where(F.col("most").isNull() | (100 * F.col("most") < covered * F.col("a")))

    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    # A language's phrases are first cut to the best in many small groups, so none of them is sorted by one task.
    dealt = kept.withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions")))))
    best = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    totals = stream.where("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
