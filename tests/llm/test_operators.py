"""The corpus operators against brute-force versions, round trips and held-out accuracy, on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fraudlens.llm import bpe, jobs, learning, near_copies, outliers, packing, repeats, toxicity, warc
from fraudlens.llm.components import connected_components
from fraudlens.llm.compression_quality import fit, score_quality
from fraudlens.llm.fingerprints import fingerprint, likeness
from fraudlens.llm.packed import groups, in_slices
from fraudlens.llm.similar_sets import signatures
from fraudlens.llm.url_rules import Rule, judge_urls

ODD = [None, "", " \n\t", "one", "ÄÖ ü\nÄÖ ü\n", "a " * 300, "x" * 5000, "<|endoftext|> it's </w> 12\x1c3 　 ok"]
DOCS = "doc_id long, text string"


def texts(seed: int, n: int, words: int = 60) -> list[str]:
    rng = random.Random(seed)
    passages = [" ".join(f"w{rng.randint(0, words)}" for _ in range(rng.randint(20, 90))) for _ in range(8)]
    out = []
    for _ in range(n):
        parts = [rng.choice(passages) if rng.random() < 0.5 else f"v{rng.randint(0, 999)}" for _ in range(rng.randint(1, 5))]
        out.append("\n".join(parts))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = list(enumerate(ODD + texts(1, 150)))
    return spark.createDataFrame([*rows, rows[20], (None, rows[21][1])], DOCS).repartition(3)


def collected(table):
    return sorted((tuple(r) for r in table.collect()), key=str)


def test_repeats_match_brute_force(docs):
    rows = [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()]
    order = lambda i: float("inf") if i is None else i
    first = {}
    for i, w in rows:
        for j in range(len(w) - 49):
            k = tuple(w[j : j + 50])
            first[k] = min(first.get(k, order(i)), order(i))
    want = []
    for i, w in rows:
        gone = set()
        for j in range(len(w) - 49):
            if first[tuple(w[j : j + 50])] < order(i):
                gone |= set(range(j, j + 50))
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone)
        want.append((i, len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    assert collected(repeats.remove_repeats(docs)) == sorted(want, key=str)


def test_repeats_keep_columns_with_clashing_names(spark):
    rows = [(1, "a b " * 40, "x"), (2, "a b " * 40, "y"), (3, None, "z")]
    table = spark.createDataFrame(rows, "doc_id long, text string, slice string").selectExpr("slice", "doc_id", "text", "doc_id rest")
    out = repeats.remove_repeats(table, keep_columns=True)
    assert out.columns == table.columns
    assert sorted(r.slice for r in out.collect()) == ["x", "z"]


@pytest.mark.parametrize("block", [1024, 7])
def test_near_copies_match_brute_force(docs, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    rows = [(r.doc_id, (r.text or "").encode().lower().split()) for r in docs.collect()]
    sets = [(i, {tuple(w[j : j + 4]) for j in range(max(1, len(w) - 3))} if w else set()) for i, w in rows]
    parent = {i: i for i, _ in sets if i is not None}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in sets:
        for k, b in sets:
            if i is not None and k is not None and a and 100 * len(a & b) >= 85 * len(a | b):
                x, y = sorted((root(i), root(k)))
                parent[y] = x
    want = [(i, len(s), None if i is None else root(i)) for i, s in sets]
    assert collected(near_copies.near_copies(docs, percent=85, shingle=4)) == sorted(want, key=str)


@pytest.mark.parametrize("percent", [50, 70, 75, 85])
def test_similar_sets_of_all_sizes_share_a_signature(percent):
    rng = np.random.default_rng(7)
    for large in range(2, 200):
        small = -(-large * percent // 100)
        elements = rng.integers(0, 1 << 63, large, dtype=np.uint64)
        found, owner = signatures(np.concatenate([elements[:small], elements]), np.array([0, small, small + large]), percent)
        assert small == large or np.intersect1d(found[owner == 0], found[owner == 1]).size


def test_more_text_is_dealt_into_more_groups(docs, monkeypatch):
    monkeypatch.setattr(near_copies, "GROUP_BYTES", 1000)
    size = sum(len((r.text or "").encode()) for r in docs.collect())
    assert near_copies.group_count(docs) == size // 1000 + 1 > 8


def test_components(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (9, 8), (5, 5), (None, 4), (3, 1)], "a long, b long")
    assert collected(connected_components(links)) == [(1, 1), (2, 1), (3, 1), (8, 8), (9, 8)]


def test_encoding_equals_the_library(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(bpe, "DECODED_AT_ONCE", 100)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    want, digests = [], []
    for r in docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        raw = struct.pack(f"<{len(ids)}I", *ids)
        want.append((r.doc_id, len(ids), raw, text))
        digests.append((r.doc_id, len(ids), hashlib.sha256(raw).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
    assert collected(bpe.decode(bpe.encode(docs, path), path)) == sorted(want, key=str)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert collected(jobs.encode_and_decode(spark, str(tmp_path))) == sorted(digests, key=str)


def test_encoder_takes_many_special_tokens():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "a" + "<|endoftext|>" * 3000 + "<|startoftext|> b"
    assert bpe.Encoder(path).encode(text) == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_decoder_refuses_files_with_a_decoder_of_their_own():
    with pytest.raises(ValueError, match="without a decoder"):
        bpe.Decoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_packing_holds_every_token_once(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    unique.write.parquet(f"{tmp_path}/documents.parquet")
    unique = spark.read.parquet(f"{tmp_path}/documents.parquet")
    pieces = packing.pack(unique, path).toPandas()
    digests = jobs.pack_documents(spark, str(tmp_path)).toPandas().set_index(["doc_id", "start"]).ids_crc32
    for r in unique.collect():
        ids, at = [*library.encode(r.text or "", add_special_tokens=False).ids, 0], 0
        for p in pieces[pieces.doc_id == r.doc_id].sort_values("start").itertuples():
            assert (p.start, p.doc_tokens) == (at, len(ids))
            own = struct.pack(f"<{p.length}I", *ids[at : at + p.length])
            assert (p.ids, digests[p.doc_id, p.start]) == (own, zlib.crc32(own))
            at += p.length
        assert at == len(ids)
    pieces = pieces.sort_values(["sequence_id", "offset"])
    assert (pieces.groupby("sequence_id").length.cumsum() - pieces.length == pieces.offset).all()
    assert pieces.groupby("sequence_id").length.sum().max() <= 1024


def test_cuts_cost_least():
    rng = random.Random(4)
    for _ in range(30):
        places = np.array([0, *sorted(rng.sample(range(1, 40), 12)), 40])
        costs = np.array([rng.choice([0, 1, 6]) for _ in places])
        best = {0: 0.0}
        for j in range(1, len(places)):
            options = []
            for i in range(j):
                n = int(places[j] - places[i])
                if n <= 16:
                    options.append(best[i] + costs[j] + packing.OPENING + (0 if n & (n - 1) == 0 else 16 - n))
            best[j] = min(options, default=float("inf"))
        if max(np.diff(places)) <= 16:
            cuts = [0, *packing.choose_cuts(places, costs, 16).tolist()]
            paid = sum(packing.OPENING + costs[places.tolist().index(b)] + (0 if (b - a) & (b - a - 1) == 0 else 16 - b + a) for a, b in zip(cuts, cuts[1:], strict=False))
            assert paid == best[len(places) - 1]


def test_fingerprints_estimate_similarity(spark, docs):
    pairs = docs.selectExpr("doc_id", "text a", "concat(text, ' ', text, ' new words at the end') b")
    out = pairs.select("a", "b", fingerprint(F.col("a")).alias("x"), fingerprint(F.col("b")).alias("y")).withColumn("near", likeness(F.col("x"), F.col("y")))
    shingles = lambda t: {tuple(w[i : i + 5]) for w in [(t or "").split()] for i in range(max(1, len(w) - 4))}
    rows = out.collect()
    errors = [r.near - len(shingles(r.a) & shingles(r.b)) / len(shingles(r.a) | shingles(r.b)) for r in rows if r.a]
    assert abs(np.mean(errors)) < 0.03 and max(map(abs, errors)) < 0.25
    assert len({r.x for r in rows if not (r.a or "").strip()}) == 1


def test_counts_and_outliers(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9)))
    plain = [" ".join(word() + rng.choice(["", "", ",", "."]) for _ in range(120)) for _ in range(80)]
    junk = [t.replace(" ", "### ") for t in plain[:15]]
    rows = [(i, t, "en", None) for i, t in enumerate([*plain, *junk, *ODD])]
    out = {r.doc_id: r for r in outliers.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(out) == len(rows)
    assert sum(out[i].kept for i in range(80)) >= 78
    assert not any(out[i].kept for i in range(80, len(rows)))
    for i, t, _, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        grams = Counter(tuple(w[j : j + 3]) for j in range(len(w) - 2))
        again = {k for j in range(len(w) - 2) if grams[tuple(w[j : j + 3])] > 1 for k in (j, j + 1, j + 2)}
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(again))
        r = out[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want


def test_repeated_words_alone_reject_a_document(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    again = text(24)
    rows = [(i, text(100), "en", "web") for i in range(80)] + [(100, f"{text(52)} {again} {again}", "en", "web")]
    out = {r.doc_id: r for r in outliers.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert sum(out[i].kept for i in range(80)) >= 78
    assert not out[100].base_failed and not out[100].kept


@pytest.mark.parametrize("broadcast", [True, False])
def test_verdicts_change_smoothly_with_the_size_of_a_source(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(outliers, "MOST_GROUPS", 0)
    rng = random.Random(3)
    word = lambda least, most: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(least, most)))
    common = [" ".join(word(2, 9) for _ in range(100)) for _ in range(300)]
    # A clean source of its own style: short words and many commas.
    style = [" ".join(word(1, 4) + rng.choice(["", ","]) for _ in range(100)) for _ in range(54)]
    distances = []
    for size in (46, 54):
        rows = [(i, t, "en", "web") for i, t in enumerate(common)] + [(1000 + i, t, "en", "chat") for i, t in enumerate(style[:size])]
        table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
        out = {r.doc_id: r for r in outliers.judge(table).collect()}
        assert len(out) == len(rows) and all(out[1000 + i].kept for i in range(size))
        distances.append([out[1000 + i].distance for i in range(46)])
    assert np.abs(np.subtract(*distances)).max() < 2
    assert outliers.judge(table.limit(0)).collect() == []


def test_a_group_of_copies_is_compared_with_its_hub_only(spark, monkeypatch):
    rng = random.Random(5)
    page = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(page[:390] + [f"n{i}"] + page[390:])) for i in range(300)] + [(900, " ".join(rng.sample(page, 400)))]
    monkeypatch.setattr(near_copies, "BLOCK", 20)
    shipped = []
    plain = near_copies._marks
    monkeypatch.setattr(near_copies, "_marks", lambda ids: shipped.append(ids.count()) or plain(ids))
    out = {r.doc_id: r.component_id for r in near_copies.near_copies(spark.createDataFrame(rows, DOCS)).collect()}
    assert out == {i: 0 for i in range(300)} | {900: 900}
    assert len(shipped) == 1  # no second comparison of blocks


def test_long_labelled_texts_teach_by_pieces_of_the_whole(spark):
    long = "".join(f"{i:08d}" for i in range(50_000))
    docs = spark.createDataFrame([(1, long), (2, "short"), (3, None)], DOCS)
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1)], "doc_id long, good int")
    (first, second), kinds = learning.labelled_sample(docs, labels, "good")
    assert (second, kinds.tolist()) == ("short", [1, 0])
    assert len(first) == learning.SAMPLE_CHARS and first[:2000] == long[:2000] and first[-2000:] == long[-2000:]


def test_quality_scores_unseen_documents(spark):
    rng = random.Random(3)
    good = lambda: " ".join(rng.choice(["river", "stone", "walks", "the", "and", "under", "quiet", "morning"]) for _ in range(80))
    rows = [(i, good() if i % 3 else good().upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = score_quality(table.select("doc_id", "text"), table.where("doc_id < 300").select("doc_id", "quality")).where("doc_id >= 300").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scores]) > 0.95
    empty = score_quality(table.limit(0).select("doc_id", "text"), table.select("doc_id", "quality"))
    assert empty.count() == 0


def test_quality_learns_from_the_end_of_texts():
    rng = random.Random(6)
    clean = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    # Made-up junk that begins after 3,500 bytes of clean text.
    rows = [(clean(500) + (" CLICK HERE TO WIN A PRIZE" * 20 if i // 2 % 2 else clean(70)), 1 - i // 2 % 2) for i in range(200)]
    model = fit([t for t, _ in rows], np.array([y for _, y in rows], float))
    assert [b"TO WIN A PRIZE" in d for d in model.dictionaries] == [True, False]


@pytest.mark.parametrize("terms", toxicity.IDENTITY_TERMS)
def test_toxicity_ignores_who_is_mentioned(terms, monkeypatch):
    rng = random.Random(5)
    filler = lambda: [rng.choice(["table", "walks", "green", "slowly", "paper"]) for _ in range(12)]
    rows = []
    for i in range(600):
        toxic = i % 2
        # Made-up training bias: group mentions are far more common in the toxic rows.
        group = [rng.choice(terms)] if rng.random() < (0.7 if toxic else 0.1) else []
        rows.append((" ".join([*filler(), *group, *(["nasty"] if toxic and rng.random() < 0.8 else [])]), toxic))
    texts, labels = [t for t, _ in rows], np.array([y for _, y in rows], float)
    neutral = toxicity._all([*(f"{t} walks green paper slowly table" for t in terms), "walks green paper slowly table", "nasty green paper"])
    fair = toxicity.fit(texts, labels).scores(neutral)
    assert fair[-1] > 0.8
    assert np.abs(fair[:-2] - fair[-2]).max() < 0.05
    monkeypatch.setattr(toxicity, "SWAP_WEIGHT", 0.0)
    biased = toxicity.fit(texts, labels).scores(neutral)
    assert np.abs(biased[:-2] - biased[-2]).max() > 0.1


def test_counterfactuals_change_mentions_only():
    assert toxicity.counterfactuals("Muslims walk") == ["christians walk", " walk"] and toxicity.counterfactuals("trees walk") == []


def test_urls(spark):
    link = '<link rel="canonical" href="{}">'.format
    rows = [
        (1, "http://Bad.net/x?q=1", None),
        (2, "https://fine.org/a", link("http://bad.net/x?q=1")),
        (3, "https://fine.org/fr/b", link("//fine.org/a")),
        (4, "https://fine.org/c", '<meta http-equiv="refresh" content="0; url=/a">'),
        (5, None, link("http://bad.net/")),
        (6, "nothing", ""),
        (7, "https://other.org/", None),
        (8, "https://good.org/a", link("/login?next=http://bad.net/x?q=1")),
    ]
    out = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), [Rule("block", "net"), Rule("allow", "org", "/fr/")])
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in out.collect()}
    assert got == {
        1: ("bad.net", "/x", "net/", "block"),
        2: ("fine.org", "/a", None, "block"),
        3: ("fine.org", "/fr/b", "org/fr/", "allow"),
        4: ("fine.org", "/c", None, "block"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("other.org", "/", None, "allow"),
        8: ("good.org", "/a", None, "allow"),
    }


def test_warc_round_trip(spark, tmp_path):
    html = "<p>ä\r\n\r\n</p>" * 20
    rows = [(3, "http://a/", html), (2, "http://b/\r\nX: y", html), (5, None, html), (7, "u", "short"), (8, "u", "short"), (9, "u", None)]
    folder = str(tmp_path / "archives")
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), folder)
    records = warc.read_records(index, folder)
    payload = {r.page_id: r.payload for r in records.collect()}
    assert payload == {2: html.encode(), 3: None, 5: None, 7: b"short", 8: b"short", 9: b""}
    want = [(i, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(), "revisit" if i in (3, 5) else "response", 2 if i in (3, 5) else None) for i, _, h in rows]
    assert collected(warc.catalogue(records, str(tmp_path / "catalogue"))) == sorted(want, key=str)
    assert warc.read_records(index.where("page_id = 8"), folder).count() == 1


def test_only_groups_that_occur_are_visited():
    found = groups(np.array([900_000, 3, 900_000, 0]), 1_000_000)
    assert [(k, at.tolist()) for k, at in found] == [(0, [3]), (3, [1]), (900_000, [0, 2])]
    assert groups(np.zeros(0, np.int64), 10) == []


def test_rows_without_an_id_are_spread(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(None, f"{passage} {i}") for i in range(40)]
    table = spark.createDataFrame([*rows, (7, passage)], DOCS)
    sliced, count = in_slices(table, limit=1000)
    assert count > 5 and sliced.where("doc_id is null").select("slice").distinct().count() > 5
    assert {(r.doc_id, r.n_removed) for r in repeats.remove_repeats(table).collect()} == {(7, 0), (None, 60)}


@pytest.fixture(scope="module")
def long_docs(spark):
    """Two texts of over 3 MB that differ in one word, a short one with a passage of theirs, one repeated row, and columns named like the operators' own."""
    words = [f"word{i * 7919 % 1_000_003}" for i in range(330_000)]
    first = " ".join(words)
    second = " ".join([*words[:200_000], "other", *words[200_001:]])
    passage = " ".join(words[329_900:329_960])
    assert len(first) > 3 << 20
    rows = [(1, first), (2, second), (3, f"{passage} end"), (4, "short text"), (4, "short text"), (5, None)]
    extra = [f"'own' as {c}" for c in ("slice", "rest", "score", "n_words", "hash", "bucket", "digest", "place", "ids", "n", "kept", "_group")]
    return spark.createDataFrame(rows, DOCS).selectExpr("*", "'en' lang", "'web' source", *extra)


def test_long_texts_near_copies_and_repeats(long_docs):
    classes = {(r.doc_id, r.component_id) for r in near_copies.near_copies(long_docs).collect()}
    assert classes == {(1, 1), (2, 1), (3, 3), (4, 4), (5, 5)}
    removed = collected(repeats.remove_repeats(long_docs).select("doc_id", "n_words", "n_removed"))
    assert removed == [(1, 330_000, 0), (2, 330_000, 329_999), (3, 61, 60), (4, 2, 0), (4, 2, 0), (5, 0, 0)]


def test_long_texts_counts_and_fingerprints(long_docs):
    judged = collected(outliers.judge(long_docs).select("doc_id", "n_words", "base_failed"))
    assert judged == [(1, 330_000, False), (2, 330_000, False), (3, 61, False), (4, 2, True), (4, 2, True), (5, 0, True)]
    prints = {r.doc_id: r.f for r in long_docs.select("doc_id", fingerprint(F.coalesce("text", F.lit(""))).alias("f")).collect()}
    pair = long_docs.sparkSession.createDataFrame([(prints[1], prints[2], prints[4])], "a string, b string, c string")
    near, far = pair.select(likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("c"))).first()
    assert near > 0.95 and far < 0.2


def test_long_texts_survive_encoding(long_docs):
    vocabulary = jobs.tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(vocabulary)
    library.no_padding()
    library.no_truncation()
    rows = bpe.decode(bpe.encode(long_docs.where("doc_id in (1, 4, 5)"), vocabulary), vocabulary).select("doc_id", "n_tokens", "text").collect()
    texts = {r.doc_id: r.text or "" for r in long_docs.collect()}
    assert sorted(r.doc_id for r in rows) == [1, 4, 4, 5]
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids) and r.text == library.decode(ids, skip_special_tokens=False)
