"""Hotspots, monthly drift, the merchant table and the training table on small made-up transactions."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from itertools import combinations, product

import pytest

from fraudlens.plans import hotspots, merchants, mix_drift

TXNS = (
    "id long, date timestamp_ntz, card_id long, amount string, use_chip string, merchant_id long,"
    " merchant_city string, merchant_state string, zip string, mcc long"
)


def txn(i, at=datetime(2015, 1, 1), card=1, amount="$5.00", chip="Swipe Transaction", merchant=1, city="A", state="CA", zip_="09345", mcc=1):
    return (i, at, card, amount, chip, merchant, city, state, zip_, mcc)


def test_hotspots_match_brute_force(spark, tmp_path):
    draw = random.Random(7)
    facts, rows, labels = [], [], []
    for i in range(3000):
        mcc, card, state, hour = draw.choice([1, 2, 9]), draw.choice([1, 2, 3]), draw.choice(["CA", "NY", None]), draw.choice([1, 2])
        fraud = draw.random() < (0.6 if (mcc, card, hour) == (1, 2, 1) else 0.02)
        rows.append(txn(i, datetime(2015, 1, 1, hour), card, mcc=mcc, state=state))
        labels += [(i, " YES" if fraud else "no")] * (1 + i % 2)
        brand, kind = {1: ("Visa", "Debit"), 2: ("Amex", None), 3: (None, None)}[card]
        facts += [(({1: "food", 2: "fuel"}.get(mcc), brand, kind, state, hour), fraud)] * (1 + i % 2)

    def count(segment):
        inside = [f for values, f in facts if all(s is None or s == v for s, v in zip(segment, values, strict=True))]
        return len(inside), sum(inside)

    want = set()
    for segment in product(*({None, *(v[i] for v, _ in facts)} for i in range(5))):
        fixed = [i for i in range(5) if segment[i] is not None]
        n, k = count(segment)
        broader = [count([None if i == j else v for i, v in enumerate(segment)]) for j in fixed]
        if fixed and n >= 100 and k and all(k * bn >= 2 * bk * n for bn, bk in broader):
            want.add((*segment, n, k))
    cards = spark.createDataFrame([(1, "Visa", "Debit"), (2, "Amex", None)], "id long, card_brand string, card_type string")
    codes = spark.createDataFrame([(1, "food"), (2, "fuel")], "mcc_code long, description string")
    found = hotspots.fraud_hotspots(
        spark.createDataFrame(rows, TXNS), spark.createDataFrame(labels, "transaction_id long, is_fraud string"), cards, codes, str(tmp_path / "s"), min_txns=100
    )
    assert want and {tuple(r)[:7] for r in found.collect()} == want


def test_drift_is_nothing_for_equal_shares_and_one_for_new_values(spark):
    rows = [txn(0), txn(1, mcc=2), txn(2, datetime(2015, 2, 3)), txn(3, datetime(2015, 2, 4), mcc=2), txn(4, datetime(2016, 2, 1), mcc=3)]
    found = {(r.month, r.attribute): tuple(r)[2:] for r in mix_drift.transaction_mix_drift(spark.createDataFrame(rows + rows[:1], TXNS)).collect()}
    assert len(found) == 10
    assert found[date(2015, 2, 1), "mcc"] == (2, 2, 0.0)
    assert found[date(2016, 2, 1), "mcc"] == (1, 2, 1.0)
    assert found[date(2016, 2, 1), "hour"] == (1, 2, 0.0)


def test_merchant_place_ties_and_float_zips(spark):
    rows = [txn(5, city="B"), txn(2, zip_="9345.0"), txn(3, city="B", mcc=7), txn(9), txn(7, merchant=2, city="ONLINE", state=None, zip_=None, mcc=7)]
    codes = spark.createDataFrame([(1, "food")], "mcc_code long, description string")
    found = merchants.merchant_table(spark.createDataFrame(rows + rows[:2], TXNS), codes)
    assert sorted(map(tuple, found.collect())) == [(1, "A", "CA", "09345", 2, 1, "food", 4), (2, "ONLINE", None, None, 1, 7, None, 1)]
