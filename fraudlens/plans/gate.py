"""The fraud-rate quality gate.

A refresh is trusted only when the overall fraud rate of labelled
transactions, rounded to 4 places, lies within a band (0.10 to 0.20 percent
by default, both ends included). A load that lost or duplicated labels
usually moves the rate out of that band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fraudlens.operators.labelled import fraud_rates, labelled_rows

LOW = 0.10
HIGH = 0.20


def _with_passed(rates: DataFrame, low: float, high: float) -> DataFrame:
    rate = F.col("fraud_rate_pct")
    return rates.withColumn("passed", F.coalesce(rate.between(F.lit(low), F.lit(high)), F.lit(False)))


def gate_row(labelled: DataFrame, low: float = LOW, high: float = HIGH) -> Row:
    """The gate's single row over labelled rows, fetched to the driver."""
    return _with_passed(fraud_rates(labelled, []), low, high).first()


def assert_fraud_rate(labelled: DataFrame, low: float = LOW, high: float = HIGH) -> Row:
    """Return the gate row, raising ValueError that states the rate when the
    gate fails."""
    row = gate_row(labelled, low, high)
    if not row["passed"]:
        raise ValueError(f"fraud rate gate failed: rate {row['fraud_rate_pct']} percent is outside [{low}, {high}]")
    return row


def fraud_rate_gate(txns: DataFrame, labels: DataFrame, low: float = LOW, high: float = HIGH) -> DataFrame:
    """One row: total_txns, fraud_txns, fraud_rate_pct and passed.

    The gate is evaluated before this returns. When the rate is outside the
    band (or undefined, with no labelled rows) it raises ValueError with the
    rate, whatever the caller would have done with the row.
    """
    row = assert_fraud_rate(labelled_rows(txns, labels), low, high)
    schema = "total_txns bigint, fraud_txns bigint, fraud_rate_pct double, passed boolean"
    return txns.sparkSession.createDataFrame([tuple(row[c.split()[0]] for c in schema.split(", "))], schema)
