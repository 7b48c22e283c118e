"""Sketch-based queries against brute-force answers over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fraudlens import jobs
from fraudlens.functions.values import money_value
from fraudlens.operators.labelled import distinct_transactions
from fraudlens.sources.tables import read_table


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_distinct_cards_within_bound(spark, data_root, folder_name):
    root = f"{data_root}/{folder_name}"
    got = {r["merchant_id"]: (r["txns"], r["cards_approx"]) for r in jobs.approx_distinct_cards_by_merchant(spark, root).collect()}
    d = distinct_transactions(read_table(spark, root, "transactions"))
    exact = {
        r["merchant_id"]: (r["txns"], r["cards"])
        for r in d.groupBy("merchant_id").agg(F.count("*").alias("txns"), F.count_distinct("card_id").alias("cards")).collect()
    }
    assert got.keys() == exact.keys()
    for m, (txns, cards) in exact.items():
        assert got[m][0] == txns
        if cards < 100:
            assert got[m][1] == cards
        else:
            assert abs(got[m][1] - cards) <= 0.1 * cards


def _rank_ok(values, v, q, n):
    """v is one of the values and its rank is within 1% of n of q * n, or
    within half a rank where no rank can be closer (small n)."""
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    target = q * n
    slack = max(0.01 * n, 0.5)
    return v in values and (lo - slack <= target <= hi + slack)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_amount_quantiles_rank_bound(spark, data_root, folder_name):
    root = f"{data_root}/{folder_name}"
    got = jobs.approx_amount_quantiles_by_category(spark, root).collect()
    d = distinct_transactions(read_table(spark, root, "transactions")).select("mcc", money_value("amount").alias("a"))
    cats = read_table(spark, root, "mcc_codes")
    named = d.join(cats, d["mcc"] == cats["mcc_code"], "left").select(F.col("description").alias("c"), "a")
    values = {}
    for r in named.where(F.col("a").isNotNull()).collect():
        values.setdefault(r["c"], []).append(r["a"])
    for r in got:
        vals = sorted(values.get(r["merchant_category"], []))
        assert r["n"] == len(vals)
        if not vals:
            assert r["p50"] is None
            continue
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, r[col], q, len(vals)), (r["merchant_category"], col)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, data_root, folder_name):
    root = f"{data_root}/{folder_name}"
    got = {r["merchant_id"]: r["txns_approx"] for r in jobs.approx_heavy_hitter_merchants(spark, root).collect()}
    txns = read_table(spark, root, "transactions")
    n = txns.count()
    exact = {r["merchant_id"]: r["count"] for r in txns.groupBy("merchant_id").count().collect()}
    for m, c in exact.items():
        if c >= 0.01 * n:
            assert m in got
        if c < 0.009 * n:
            assert m not in got
    for m, c in got.items():
        assert abs(c - exact[m]) <= 0.001 * n


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approximate_median_rank_bound(spark, data_root, folder_name):
    root = f"{data_root}/{folder_name}"
    approx = {r["is_fraud"]: r for r in jobs.amount_by_label(spark, root).collect()}
    exact = {r["is_fraud"]: r for r in jobs.amount_by_label_exact(spark, root).collect()}
    assert approx.keys() == exact.keys()
    from fraudlens.plans.amounts import flag_rows

    rows = flag_rows(read_table(spark, root, "transactions"), read_table(spark, root, "fraud_labels"))
    for flag, r in approx.items():
        assert (r["txns"], r["avg_amount"], r["max_amount"]) == (
            exact[flag]["txns"], exact[flag]["avg_amount"], exact[flag]["max_amount"]
        )
        cond = F.col("is_fraud").isNull() if flag is None else F.col("is_fraud") == flag
        vals = sorted(float(x["amount"]) for x in rows.where(cond & F.col("amount").isNotNull()).collect())
        if vals:
            assert _rank_ok(vals, r["median_amount"], 0.5, len(vals))
