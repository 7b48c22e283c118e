"""Rows joined by id go to as many tasks as their tables' size asks for."""

from __future__ import annotations

import os

import pytest

from fraudlens import jobs
from fraudlens.operators import spread
from fraudlens.session import work_dir
from fraudlens.sources import tables

BY_ID = [
    "fraud_rate_by_year",
    "fraud_rate_by_hour",
    "fraud_rate_by_credit_score_band",
    "fraud_rate_by_category_code",
    "fraud_rate_by_category",
    "fraud_rate_by_age_band",
    "daily_fraud_counts",
    "fraud_rate_by_weekday_hour",
    "fraud_rate_by_card_traits",
    "fraud_rate_by_card",
    "label_coverage",
    "orphan_labels",
    "fraud_rate_by_use_chip",
]


@pytest.mark.parametrize("name", BY_ID)
def test_tasks_follow_the_input(spark, sf001, monkeypatch, name):
    monkeypatch.setattr(spread, "TASK_BYTES", 50_000)
    tasks = spread.tasks_for(*jobs._t(spark, sf001, "transactions", "fraud_labels"))
    assert tasks > 20
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count(f", {tasks}), REPARTITION_BY_NUM") == 2


def test_velocity_reads_each_charge_once(spark, sf001):
    plan = jobs.card_velocity(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "(RangeFrame, -" not in plan


def test_large_files_are_shared_out(spark, sf001, monkeypatch):
    (table,) = jobs._t(spark, sf001, "transactions")
    assert spread.shared_out(table, "id") is table
    monkeypatch.setattr(spread, "TASK_BYTES", 20_000)
    dealt = spread.shared_out(table, "id")
    assert dealt.rdd.getNumPartitions() > table.rdd.getNumPartitions()
    assert dealt.count() == table.count()


def test_csv_files_are_small(spark, monkeypatch):
    monkeypatch.setattr(tables, "CSV_FILE_ROWS", 10)
    path = f"{work_dir(spark, 'csv')}/numbers.csv"
    tables.write_csv(spark.range(95).coalesce(1), path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 10 and all(f.endswith(".csv.gz") for f in files)
    assert tables.read_csv(spark, path).count() == 95
