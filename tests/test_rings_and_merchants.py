"""Rings, stored card sketches, restated months and repaired reading of labels, on made-up and given rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fraudlens.operators.graph import connected_groups
from fraudlens.plans import merchants, reports, rings
from fraudlens.session import work_dir
from fraudlens.sources.tables import FRAUD_LABELS_SCHEMA, TRANSACTIONS_SCHEMA, read_table

START = dt.datetime(2019, 1, 1)


def charge(i, hours, card, merchant, mcc=1, use_chip="Swipe Transaction", state="CA"):
    return (i, START + dt.timedelta(hours=hours), card, card, "$1.00", use_chip, merchant, "X", state, None, mcc, None)


def groups(links):
    """Smallest member of each connected group, by union and find."""
    top = {n: n for pair in links for n in pair}

    def find(n):
        while top[n] != n:
            n = top[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        top[high] = low
    return {n: find(n) for n in top}


@pytest.mark.parametrize("links", [[(i, i + 1) for i in range(300)], [(7, 7), (9, 8)], [], None])
def test_connected_groups(spark, links):
    draw = random.Random(1)
    links = links if links is not None else [(draw.randint(0, 400), draw.randint(0, 400)) for _ in range(260)]
    table = spark.createDataFrame([*links, (None, 5)], "a bigint, b bigint")
    got = connected_groups(table, work_dir(spark, "groups"))
    assert {r.node: r.group for r in got.collect()} == groups(links)


def plain_rings(txns, labels):
    """Links between all pairs of visits, compared one by one."""
    fraud = {r.transaction_id for r in labels if (r.is_fraud or "").strip().lower() == "yes"}
    rows = {r.id: r for r in txns}.values()
    first = {}
    for r in rows:
        if r.id in fraud:
            first[r.card_id] = min(r.date, first.get(r.card_id, r.date))
    visits = [r for r in rows if r.card_id in first and r.use_chip != "Online Transaction" and first[r.card_id] - dt.timedelta(days=30) <= r.date < first[r.card_id]]
    links = [(c, c) for c in first]
    links += [(a.card_id, b.card_id) for a in visits for b in visits if a.merchant_id == b.merchant_id and abs(a.date - b.date) <= dt.timedelta(days=1)]
    ring = groups(links)
    return {(c, first[c], ring[c], sum(ring[c] == x for x in ring.values())) for c in first}


def test_rings_equal_comparing_all_visits(spark):
    draw = random.Random(2)
    rows = [charge(i, draw.randint(0, 1500) + draw.choice([0, 0.5]), draw.randint(0, 40), draw.randint(0, 12), use_chip=draw.choice(["Chip Transaction", "Online Transaction"])) for i in range(900)]
    rows += [charge(2000 + i, 24 * i, 100 + i, 99) for i in range(4)] + [charge(3000 + i, 600, 100 + i, 98) for i in range(4)]
    labels = [(i, draw.choice(["Yes", " yes", "No", None])) for i in range(0, 900, 30)] + [(3000 + i, "YES") for i in range(4)]
    txns, known = spark.createDataFrame([*rows, rows[0], rows[5]], TRANSACTIONS_SCHEMA), spark.createDataFrame(labels, FRAUD_LABELS_SCHEMA)
    got = rings.fraud_rings(txns, known, work_dir(spark, "rings"))
    want = plain_rings(txns.collect(), known.collect())
    assert {tuple(r) for r in got.collect()} == want
    assert max(n for *_, n in want) >= 4


def test_stored_sketches_answer_for_any_days(spark, odd):
    txns = read_table(spark, odd, "transactions")
    path = f"{work_dir(spark, 'cards')}/daily"
    merchants.store_daily_cards(txns.where("date < '2015-06-10'"), path)
    # Half a day is replaced when the whole day is loaded.
    merchants.store_daily_cards(txns.where("date >= '2015-06-09'"), path)
    d = txns.dropDuplicates(["id"])
    distinct = {}
    for r in d.select("merchant_id", "card_id", F.trunc("date", "month").alias("month")).collect():
        distinct.setdefault((r.merchant_id, r.month), []).append(r.card_id)
    back = lambda m, n: dt.date(m.year - (m.month <= n), (m.month - n - 1) % 12 + 1, 1)
    got = merchants.merchant_active_cards(spark, path).collect()
    assert len(got) == len(distinct)
    for r in got:
        year = {c for n in range(12) for c in distinct.get((r.merchant_id, back(r.month, n)), [])}
        own = distinct[r.merchant_id, r.month]
        assert (r.txns, r.cards_month, r.cards_12m) == (len(own), len(set(own)), len(year))
    some = merchants.active_cards(spark, path, "2014-03-05", "2016-01-01").collect()
    want = d.where("date >= '2014-03-05' and date < '2016-01-01'").groupBy("merchant_id").agg(F.count("*"), F.countDistinct("card_id"))
    assert {tuple(r) for r in some} == {tuple(r) for r in want.collect()}


def test_sketches_stay_close_for_many_cards(spark):
    rows = spark.range(60_000).select("id", F.lit(1).alias("merchant_id"), F.col("id").alias("card_id"), F.expr("timestamp_ntz'2019-01-01' + make_interval(0, 0, 0, int(id % 60))").alias("date"))
    path = f"{work_dir(spark, 'cards')}/daily"
    merchants.store_daily_cards(rows, path)
    got = {r.month.month: (r.cards_month, r.cards_12m) for r in merchants.merchant_active_cards(spark, path).collect()}
    assert abs(got[1][0] - 31_000) < 3100 and abs(got[3][1] - 60_000) < 6000


def test_category_drift_passes_gaps_and_counts_changes_back(spark):
    month = 24 * 31
    codes = {0: [5, 5, 9], month: [9, 5], 4 * month: [9, 9, 5], 5 * month: [5], 7 * month: [5, 8, 8]}
    rows = [charge(100 * h + i, h, 1, 3, mcc) for h, of in codes.items() for i, mcc in enumerate(of)]
    got = merchants.merchant_category_drift(spark.createDataFrame([*rows, rows[2], rows[2]], TRANSACTIONS_SCHEMA)).collect()
    assert sorted((r.month.month, r.previous_mcc, r.mcc) for r in got) == [(5, 5, 9), (6, 9, 5), (8, 5, 8)]


def test_rollup_has_its_total_without_labels(spark):
    txns, labels = spark.createDataFrame([charge(1, 0, 1, 1)], TRANSACTIONS_SCHEMA), spark.createDataFrame([], FRAUD_LABELS_SCHEMA)
    codes = spark.createDataFrame([(1, "Shops")], "mcc_code bigint, description string")
    assert [tuple(r) for r in reports.category_month_rollup(txns, labels, codes).collect()] == [("all", None, None, 0, 0)]
