"""Hand-worked expectations on eight transactions built in the test.

The rows are made up for the test: partial labels, an unknown card and
category, null states, a refund, a null amount and an orphan label.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fraudlens.plans import amounts, gate, reports
from fraudlens.sources.tables import FRAUD_LABELS_SCHEMA, TRANSACTIONS_SCHEMA

T = dt.datetime

FACTS = [
    # id, date, card_id, amount, merchant_state, mcc, label
    (1, T(2019, 1, 1, 0, 0, 0), 10, "$10.00", "CA", 5411, "No"),
    (2, T(2019, 1, 15, 3, 30, 0), 10, "$200.00", "CA", 5411, " YES"),
    (3, T(2019, 1, 31, 23, 59, 59), 11, "$-20.00", "NY", 5812, "no "),
    (4, T(2019, 2, 1, 0, 0, 0), 11, "$30.00", None, 5812, "No"),
    (5, T(2019, 2, 10, 3, 5, 0), 99, "$400.00", None, 9999, "Yes"),
    (6, T(2019, 4, 2, 12, 0, 0), 12, "$40.00", "NY", 5499, "NO"),
    (7, T(2019, 4, 3, 12, 10, 0), 12, None, "CA", 5411, "?"),
    (8, T(2019, 4, 4, 12, 20, 0), 10, "$999.00", "CA", 5411, None),
]


@pytest.fixture(scope="module")
def tables(spark):
    txns = spark.createDataFrame(
        [(i, d, 1, c, a, "Swipe Transaction", 1, "X", s, None, m, None) for i, d, c, a, s, m, _ in FACTS],
        TRANSACTIONS_SCHEMA,
    )
    label_rows = [(i, lab) for i, *_, lab in FACTS if i != 8] + [(77, "Yes")]
    labels = spark.createDataFrame(label_rows, FRAUD_LABELS_SCHEMA)
    cards = spark.createDataFrame(
        [(10, "Visa", "Debit"), (11, "Visa", "Credit"), (12, "Mastercard", "Debit")],
        "id bigint, card_brand string, card_type string",
    )
    mcc = spark.createDataFrame(
        [(5411, "Grocery"), (5499, "Grocery"), (5812, "Restaurants")], "mcc_code bigint, description string"
    )
    return txns, labels, cards, mcc


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_overall(tables):
    txns, labels, _, _ = tables
    assert rows(reports.fraud_rate_overall(txns, labels)) == [(7, 2, 28.5714)]


def test_by_category_merges_descriptions_and_keeps_unknown(tables):
    txns, labels, _, mcc = tables
    got = rows(reports.fraud_rate_by_category(txns, labels, mcc, min_txns=1))
    assert got == [(None, 1, 1, 100.0), ("Grocery", 4, 1, 25.0), ("Restaurants", 2, 0, 0.0)]


def test_by_card_drops_unknown_cards(tables):
    txns, labels, cards, _ = tables
    got = rows(reports.fraud_rate_by_card(txns, labels, cards))
    assert got == [("Visa", "Debit", 2, 1, 50.0), ("Mastercard", "Debit", 2, 0, 0.0), ("Visa", "Credit", 2, 0, 0.0)]


def test_by_state_excludes_null(tables):
    txns, labels, _, _ = tables
    assert rows(reports.fraud_rate_by_state(txns, labels, min_txns=1)) == [("CA", 3, 1, 33.3333), ("NY", 2, 0, 0.0)]


def test_by_hour(tables):
    txns, labels, _, _ = tables
    got = rows(reports.fraud_rate_by_hour(txns, labels))
    assert got == [(0, 2, 0, 0.0), (3, 2, 2, 100.0), (12, 2, 0, 0.0), (23, 1, 0, 0.0)]


def test_amount_profile_exact(tables):
    txns, labels, _, _ = tables
    got = {r[0]: tuple(r[1:]) for r in rows(amounts.amount_by_label_exact(txns, labels))}
    assert got == {False: (4, 15.0, 10.0, 40.0), True: (2, 300.0, 200.0, 400.0), None: (1, None, None, None)}


def test_monthly_trend_running_total(tables):
    txns, labels, _, _ = tables
    got = rows(reports.monthly_fraud_trend(txns, labels))
    assert got == [
        (dt.date(2019, 1, 1), 3, 1, 33.3333, 1),
        (dt.date(2019, 2, 1), 2, 1, 50.0, 2),
        (dt.date(2019, 4, 1), 2, 0, 0.0, 2),
    ]


def test_duplicate_label_counts_twice(spark, tables):
    txns, labels, _, _ = tables
    doubled = labels.unionByName(labels.where(F.col("transaction_id") == 2))
    assert rows(reports.fraud_rate_overall(txns, doubled)) == [(8, 3, 37.5)]


def test_threshold_is_inclusive_and_top_cuts_by_key(spark):
    # Made-up groups: 21 states with equal rates, one of them below the threshold.
    facts, labels = [], []
    i = 0
    for s in range(21):
        size = 999 if s == 20 else 1000
        for _ in range(size):
            i += 1
            facts.append((i, T(2019, 1, 1), 1, 1, "$1.00", "Swipe Transaction", 1, "X", f"S{s:02d}", None, 1, None))
            labels.append((i, "No"))
    txns = spark.createDataFrame(facts, TRANSACTIONS_SCHEMA)
    lab = spark.createDataFrame(labels, FRAUD_LABELS_SCHEMA)
    got = [r[0] for r in reports.fraud_rate_by_state(txns, lab).collect()]
    assert got == [f"S{s:02d}" for s in range(20)]


@pytest.mark.parametrize(
    ("fraud", "total", "passed"),
    [(1, 1000, True), (2, 1000, True), (10, 10001, True), (1, 1001, False), (2, 999, False), (0, 0, False)],
)
def test_gate_band_is_inclusive_after_rounding(spark, fraud, total, passed):
    facts = [(i, T(2019, 1, 1), 1, 1, "$1.00", "Swipe Transaction", 1, "X", "CA", None, 1, None) for i in range(total)]
    lab = [(i, "Yes" if i < fraud else "No") for i in range(total)]
    txns = spark.createDataFrame(facts, TRANSACTIONS_SCHEMA)
    labels = spark.createDataFrame(lab, FRAUD_LABELS_SCHEMA)
    if passed:
        assert gate.fraud_rate_gate(txns, labels).first()["passed"] is True
    else:
        with pytest.raises(Exception, match="fraud rate gate failed"):
            gate.fraud_rate_gate(txns, labels).collect()
