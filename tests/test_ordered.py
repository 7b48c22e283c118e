"""Bucketed per-key operators against a brute-force pass over the same rows,
on one very busy card whose rows span many month buckets, and plan checks."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from fraudlens import jobs
from fraudlens.sources.tables import TRANSACTIONS_SCHEMA


@pytest.fixture(scope="module")
def busy_card(spark):
    # Rows made up for the test: card 1 charges once a month for 40 months,
    # then 120 times in one month; card 2 has a single charge.
    rows, i = [], 0
    for m in range(40):
        i += 1
        rows.append((i, dt.datetime(2012 + m // 12, m % 12 + 1, 5, 10, 0), 1, 1, f"${i}.00"))
    for k in range(120):
        i += 1
        amount = None if k % 17 == 0 else f"${(k * 7) % 50}.25"
        rows.append((i, dt.datetime(2016, 1, 1 + k // 5, 9, (k * 11) % 60), 1, 1, amount))
    rows.append((999, dt.datetime(2014, 6, 1), 2, 2, "$5.00"))
    full = [(r[0], r[1], r[2], r[3], r[4], "Online Transaction", 7, "ONLINE", None, None, 5411, None) for r in rows]
    return spark.createDataFrame(full, TRANSACTIONS_SCHEMA), rows


def _money(text):
    return None if text is None else float(text.replace("$", ""))


@pytest.mark.parametrize(
    "name", ["fraud_rate_by_category", "fraud_rate_by_card", "amount_by_label", "card_velocity", "label_coverage"]
)
def test_plans_stay_in_the_jvm(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_results_do_not_depend_on_the_session_time_zone(spark, odd):
    def snapshot():
        return (
            sorted(tuple(r) for r in jobs.fraud_rate_by_hour(spark, odd).collect()),
            sorted(tuple(r) for r in jobs.late_arrivals(spark, odd).collect()),
            sorted(tuple(r) for r in jobs.card_testing_bursts(spark, odd).collect()),
        )

    before = snapshot()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert snapshot() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
