"""Benchmark text, collocations and clusters against plain versions written for the tests.

All texts and vectors are made up.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlens.llm import centroids, contamination
from fraudlens.llm.collocations import collocations
from fraudlens.session import work_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_contamination(docs, items, window):
    out = []
    for doc_id, text in docs:
        w, hit, found = plain_words(text), set(), set()
        for item_id, item in items:
            words = plain_words(item)
            size = min(window, len(words))
            runs = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if size else set()
            for i in range(len(w) - size + 1):
                if size and tuple(w[i : i + size]) in runs:
                    hit |= set(range(i, i + size))
                    found |= {str(item_id)} if item_id is not None else set()
        out.append((doc_id, len(w), len(hit), tuple(sorted(found))))
    return sorted(out, key=str)


def found_contamination(spark, docs, items, window=10):
    docs = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("word", F.lit("x")).withColumn("position", F.lit(3))
    items = spark.createDataFrame(items, "item_id bigint, text string").withColumn("at", F.lit(1))
    rows = contamination.contamination(docs, items, work_dir(spark, "test"), window).collect()
    return sorted([(r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in rows], key=str)


def test_benchmark_text_equals_plain_search(spark):
    draw = random.Random(5)
    vocabulary = ["the", "The", "of", "Élan", "élan", "a1", "rare", "wörd", *"bcdefgh"]
    text = lambda n: " ".join(draw.choices(vocabulary, [20, 3, 9, 2, 2, 2, 1, 1, *[1] * 7], k=n))
    items = [(i, text(draw.choice([1, 2, 4, 5, 9, 14]))) for i in range(12)]
    items += [(20, None), (21, ""), (22, "... !"), (23, "the the the the the the"), (None, "of of of of b"), items[3], (3, "c d e f g")]
    docs = [(i, text(draw.randint(0, 60))) for i in range(60)]
    docs += [(100 + i, f"{text(7)}, {item or ''}-{text(4)}") for i, (_, item) in enumerate(items)]
    docs += [(200, None), (201, ""), (202, "-- ?"), (None, items[5][1]), docs[0], (0, "other text under one id"), (203, "the " * 3000)]
    assert found_contamination(spark, docs, items, window=4) == plain_contamination(docs, items, 4)


def test_benchmark_text_without_rows(spark):
    assert found_contamination(spark, [], [(1, "a b")]) == []
    assert found_contamination(spark, [(1, "a b")], []) == [(1, 2, 0, ())]


def test_near_places_hold_all_words_in_any_order(spark):
    docs = spark.createDataFrame([(1, "x red y fox z"), (2, "fox a b c d red"), (3, "red red"), (4, None)], "doc_id bigint, text string")
    items = contamination.item_words(spark.createDataFrame([(7, "Red fox")], "item_id bigint, text string"))
    index = contamination.write_index(docs, work_dir(spark, "test"), items)
    near = lambda n: {(r.doc_id, r.item_id, r.start, r.end) for r in contamination.find_near(index, items, n).collect()}
    assert near(3) == {(1, 7, 1, 3)}
    assert near(6) == {(1, 7, 1, 3), (2, 7, 0, 5)}


def plain_collocations(docs, least, covered, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i : i + n]) for n in range(1, 5) for i in range(len(w) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i : i + n]] = max(inside[p[i : i + n]], a)
        scored = []
        for p, a in frequent.items():
            if 100 * inside[p] >= covered * a:
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize(("least", "top"), [(3, 2000), (8, 5)])
def test_collocations_equal_plain_counts(spark, least, top, monkeypatch):
    monkeypatch.setattr("fraudlens.llm.collocations.SLICE_BYTES", 1500)  # many slices and buckets
    draw = random.Random(8)
    vocabulary = ["New", "york", "city", "the", "of", "und", "é", "É", "𝔘", "a\tb", "x:", "y.", "z\n", "w\r\n", "q!"]
    text = lambda n: draw.choice([" ", "  "]).join(draw.choices(vocabulary, range(15, 0, -1), k=n))
    docs = [(i, text(draw.randint(0, 50)), draw.choice(["en", "de", None, "und"])) for i in range(150)]
    docs += [(500, None, "en"), (501, "", None), (502, " .\t, ", "fr"), (None, "new york city hall " * 40, "en"), docs[0], docs[0], (503, "the " * 900, "es")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, lang string").withColumn("phrase", F.lit("p")).withColumn("slice", F.lit(0))
    got = collocations(table, work_dir(spark, "test"), least=least, top=top)
    assert sorted(tuple(r) for r in got.collect()) == plain_collocations(docs, least, 80, top)


def test_collocations_without_rows(spark):
    table = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert collocations(table, work_dir(spark, "test")).collect() == []


def plain_clusters(vectors, middle, rounds):
    """Lloyd's rounds in Python's own whole numbers."""
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    nearest = lambda v: min((apart(v, c), i) for i, c in enumerate(middle))
    for _ in range(rounds):
        groups = defaultdict(list)
        for v in vectors:
            groups[nearest(v)[1]].append(v)
        middle = [[sum(x) // len(groups[i]) for x in zip(*groups[i], strict=True)] if groups[i] else c for i, c in enumerate(middle)]
    return [nearest(v)[::-1] for v in vectors], middle


def test_clusters_equal_plain_rounds(spark):
    draw = np.random.default_rng(3)
    points = np.concatenate([draw.normal(c, 0.3, (40, 6)) for c in (-1, 0, 2)]).astype(np.float32).tolist()
    points += [points[0], points[0], [0.0] * 6, [500_000.0] * 6]
    odd = [None, [], [1.0] * 5, [1.0] * 7, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = list(enumerate(points + odd))
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("cluster", F.lit(9))
    kept = centroids.whole_vectors(table, size=6, scale=256)
    order = F.sha2(F.col("vec_id").cast("string").cast("binary"), 256)
    first = centroids.first_centroids(kept, 7, order)
    whole = [[int(np.floor(256.0 * x)) for x in p] for p in points]
    hashed = sorted(range(len(points)), key=lambda i: hashlib.sha256(str(i).encode()).hexdigest())[:7]
    assert first.tolist() == [whole[i] for i in hashed]
    got, final = centroids.cluster_vectors(kept, first, work_dir(spark, "test"), rounds=4)
    want, middle = plain_clusters(whole, first.tolist(), 4)
    assert sorted(tuple(r) for r in got.collect()) == [(i, c, d) for i, (c, d) in enumerate(want)]
    assert final.tolist() == middle


def test_ptolemaic_bounds_hold_and_save_distances():
    draw = np.random.default_rng(4)
    centers = draw.integers(-3000, 3000, (40, 64))
    vectors = centers[draw.integers(0, 40, 2000)] + draw.integers(-60, 60, (2000, 64))
    pivots = centroids.choose_pivots(centers)
    known = np.sqrt(centroids.squared(vectors[:, None], pivots[None]).astype(float))
    to_centers = np.sqrt(centroids.squared(centers[:, None], pivots[None]).astype(float))
    exact = centroids.squared(vectors[:, None], centers[None])
    assert (centroids.lower_bounds(known, to_centers, centroids.pivot_pairs(pivots)) <= exact).all()
    cluster, distance, computed = centroids.nearest(vectors, known, centers, pivots)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert computed < exact.size / 4


def test_clusters_without_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id bigint, embedding array<float>")
    kept = centroids.whole_vectors(table, size=4, scale=256)
    first = centroids.first_centroids(kept, 3, F.col("vec_id"))
    assert centroids.cluster_vectors(kept, first, work_dir(spark, "test"))[0].collect() == []
