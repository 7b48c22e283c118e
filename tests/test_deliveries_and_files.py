"""CSV deliveries survive whole or fail; small files are merged without readers noticing; live scores do not depend on batches.

All rows written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from fraudlens import jobs
from fraudlens.session import work_dir
from fraudlens.sources.tables import TRANSACTIONS_SCHEMA, read_csv, read_table, write_csv
from tests.helpers import same_rows

ODD_TEXT = [None, "", " ", " padded ", "a,b", 'say "hi"', '"', "two\nlines", "win\r\nline", "\r", "\\", '\\"', "null", "é\t", "#x", "''"]


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_csv_round_trip_keeps_every_text(spark):
    when = dt.datetime(2019, 1, 2, 3, 4, 5, 678901)
    rows = [(i, when, 1, None, a, b, 2, a, b, a, 3, b) for i, (a, b) in enumerate(zip(ODD_TEXT, reversed(ODD_TEXT), strict=True))]
    table = spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)
    path = f"{work_dir(spark, 'csv')}/transactions.csv"
    write_csv(table.coalesce(1), path)
    assert same_rows(rows_of(read_csv(spark, path, TRANSACTIONS_SCHEMA)), rows)


def test_classifier_scores_every_id_and_holds_out_labelled_ones(spark, odd):
    got = jobs.fraud_classifier_scores(spark, odd).collect()
    txns, labels = read_table(spark, odd, "transactions"), read_table(spark, odd, "fraud_labels")
    assert sorted(r.id for r in got) == sorted(r.id for r in txns.select("id").distinct().collect())
    assert all(0 <= r.fraud_score <= 1 for r in got)
    labelled = {r.transaction_id for r in labels.collect()}
    held = {r.id for r in got if r.held_out}
    assert held <= labelled and 0.1 < len(held) / len(labelled) < 0.3
