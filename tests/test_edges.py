"""Cases at the edges of the loading, gating and labelling jobs. All rows are made up for the tests."""

from __future__ import annotations

import datetime
import os

import pytest

from fraudlens import jobs
from fraudlens.functions.values import seconds_between
from fraudlens.plans import cleaning
from fraudlens.plans.gate import fraud_rate_gate
from fraudlens.sources.tables import read_csv, read_table

TXN = "id long, date timestamp_ntz, client_id long, card_id long, amount string, use_chip string, merchant_id long, merchant_city string, merchant_state string, zip string, mcc long, errors string"


def txn(i, when="2015-03-31 10:00:00", amount="$1.00"):
    return (i, datetime.datetime.fromisoformat(when), 1, 1, amount, "Swipe Transaction", 1, "Rome", "NY", "12345", 5411, None)


def test_amount_too_large_is_quarantined(spark):
    typed, bad = cleaning.typed_transactions(spark.createDataFrame([txn(1), txn(2, amount="$" + "9" * 20), txn(3, amount=None)], TXN))
    assert sorted(r.id for r in typed.collect()) == [1, 3]
    assert [r.id for r in bad.collect()] == [2]


def test_seconds_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT timestamp_ntz'2015-03-08 01:30:00' a, timestamp_ntz'2015-03-08 03:10:00' b")
        assert df.select(seconds_between("a", "b")).first()[0] == 6000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_gate_raises_before_any_use(spark):
    txns = spark.createDataFrame([txn(1)], TXN)
    labels = spark.createDataFrame([(1, "Yes")], "transaction_id long, is_fraud string")
    with pytest.raises(ValueError, match="100"):
        fraud_rate_gate(txns, labels)


def test_malformed_csv_rows_fail(spark, tmp_path):
    (tmp_path / "x.csv").write_text("a,b\n1,2,3\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv(spark, str(tmp_path / "x.csv")).collect()


def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path):
    for name in ("label_updates", "transactions", "fraud_labels"):
        read_table(spark, sf001, name).repartition(3).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    for job in (jobs.stream_label_update_merge, jobs.stream_hourly_fraud_counts):
        single, folder = job(spark, sf001), job(spark, str(tmp_path))
        assert single.count() > 0
        assert single.exceptAll(folder).count() == folder.exceptAll(single).count() == 0
