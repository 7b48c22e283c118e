"""Curated layout, day reloads, publishing and the refresh job."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fraudlens import jobs
from fraudlens.plans import refresh
from fraudlens.session import work_dir
from fraudlens.sources.tables import FRAUD_LABELS_SCHEMA, read_table, table_path


@pytest.fixture(scope="module")
def odd_txns(spark, odd):
    return read_table(spark, odd, "transactions")


def test_load_skips_missing_source(spark, odd):
    root = work_dir(spark, "load-test")
    manifest = [(table_path(odd, "cards"), "cards"), (f"{odd}/no_such_table.parquet", "missing")]
    with pytest.warns(UserWarning):
        got = {r["table_name"]: (r["status"], r["row_count"]) for r in refresh.load_raw_tables(spark, manifest, root).collect()}
    assert got == {"cards": ("loaded", read_table(spark, odd, "cards").count()), "missing": ("skipped", None)}


def test_scan_footprint_reads_one_year_of_days(spark, odd):
    rows = {r["layout"]: r for r in jobs.scan_footprint(spark, odd).collect()}
    assert rows["raw"]["rows"] == rows["curated_range"]["rows"] > 0
    assert rows["curated_range"]["files"] <= 366
    assert rows["curated_range"]["bytes"] < rows["curated_total"]["bytes"] / 5


def test_empty_labels_give_null_rate(spark, odd_txns):
    from fraudlens.plans import reports

    empty = spark.createDataFrame([], FRAUD_LABELS_SCHEMA)
    assert [tuple(r) for r in reports.fraud_rate_overall(odd_txns, empty).collect()] == [(0, 0, None)]
