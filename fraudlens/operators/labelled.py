"""Labelled transactions: the join every fraud report starts from.

A labelled row is a transaction paired with a training label for its id.
Repeated rows on either side multiply, so a transaction with two labels
counts twice. Instead of materialising that product, labels are first
reduced to one row per transaction id holding how many label rows it has and
how many of them read as fraud, legitimate or unreadable. Both sides are dealt
out by the id once, to as many tasks as the size of the tables asks for, and
serve the reduction and the join from there.
Report sums over those counts give exactly the totals of the multiplied rows,
while the joined table stays one row per transaction row.

Ids are near unique; the label side of any id is a single row after the
reduction, so copies of one transaction stream past it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.values import fraud_flag, rate_pct
from fraudlens.operators.spread import tasks_for

# Metadata of an id column without repeated values.
UNIQUE = "unique"

MEASURES = ("total_txns", "fraud_txns", "fraud_rate_pct")


def label_counts(labels: DataFrame) -> DataFrame:
    """One row per labelled transaction id with counts of its label rows.

    Columns: transaction_id, label_rows, fraud_rows (read 'yes'),
    legit_rows (read 'no') and unknown_rows (anything else, or null).
    """
    flag = fraud_flag("is_fraud")
    return labels.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("label_rows"),
        F.count_if(flag).alias("fraud_rows"),
        F.count_if(~flag).alias("legit_rows"),
        F.count_if(flag.isNull()).alias("unknown_rows"),
    )


COUNT_COLUMNS = ("label_rows", "fraud_rows", "legit_rows", "unknown_rows")


def labelled_rows(txns: DataFrame, labels: DataFrame | None, columns: Sequence[str | Column] = ()) -> DataFrame:
    """Transactions that have labels, one row per transaction row.

    Keeps the requested transaction columns and adds label_rows, fraud_rows,
    legit_rows and unknown_rows: the multiplicity of each row in the
    transactions-times-labels product and how it splits by flag.

    With ``labels`` None, ``txns`` is taken as already labelled (a stored
    result of this function with the needed columns), so several reports can
    share one join.
    """
    wanted = [F.col(c) if isinstance(c, str) else c for c in columns]
    if labels is None:
        return txns.select(F.col("id"), *wanted, *COUNT_COLUMNS)
    tasks = tasks_for(txns, labels)
    facts = txns.select(F.col("id"), *wanted).repartition(tasks, "id")
    counts = label_counts(labels.repartition(tasks, "transaction_id"))
    return facts.join(counts, facts["id"] == counts["transaction_id"], "inner").drop("transaction_id")


def rate_columns(total: Column, fraud: Column) -> list[Column]:
    """total_txns, fraud_txns and fraud_rate_pct from two count expressions."""
    return [
        total.alias("total_txns"),
        fraud.alias("fraud_txns"),
        rate_pct(fraud, total).alias("fraud_rate_pct"),
    ]


def fraud_rates(labelled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Labelled and fraud counts with the rounded rate per group of the named
    columns. With no keys this is one row over all labelled rows, (0, 0, null)
    when there are none.
    """
    sums = [
        F.coalesce(F.sum("label_rows"), F.lit(0)).cast("long").alias("_total"),
        F.coalesce(F.sum("fraud_rows"), F.lit(0)).cast("long").alias("_fraud"),
    ]
    grouped = labelled.groupBy(*keys).agg(*sums) if keys else labelled.agg(*sums)
    return grouped.select(*keys, *rate_columns(F.col("_total"), F.col("_fraud")))


def top_by_rate(rates: DataFrame, keys: Sequence[str], min_txns: int | None = None, top: int | None = None) -> DataFrame:
    """Groups with at least ``min_txns`` labelled rows, highest rate first,
    ties by the keys ascending with nulls last, cut to ``top`` rows."""
    out = rates if min_txns is None else rates.where(F.col("total_txns") >= min_txns)
    order = [F.col("fraud_rate_pct").desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]
    out = out.orderBy(*order)
    return out.limit(top) if top is not None else out


def distinct_transactions(txns: DataFrame) -> DataFrame:
    """One row per transaction id. Rows sharing an id are copies of one
    record, so which copy survives does not matter; the partial aggregate
    collapses copies before the shuffle. Tables of ``store_distinct`` stay as they are."""
    return txns if txns.schema["id"].metadata.get(UNIQUE) else txns.dropDuplicates(["id"])


def store_distinct(txns: DataFrame, path: str) -> DataFrame:
    """Distinct transactions stored under ``path``, for jobs that derive several
    results from them. The id column is marked, so that nothing removes copies again;
    select and filter what this returns, but do not add rows to it."""
    distinct_transactions(txns).withMetadata("id", {UNIQUE: True}).write.parquet(path)
    return txns.sparkSession.read.parquet(path)


def resolved_labels(labels: DataFrame) -> DataFrame:
    """One training label per transaction id: true if any of its label rows
    reads 'yes', else false if any reads 'no'. Ids with neither are absent."""
    flag = fraud_flag("is_fraud")
    level = F.max(F.when(flag, F.lit(2)).when(~flag, F.lit(1)))
    return (
        labels.groupBy("transaction_id")
        .agg(level.alias("_level"))
        .where(F.col("_level").isNotNull())
        .select("transaction_id", (F.col("_level") == 2).alias("is_fraud"))
    )
