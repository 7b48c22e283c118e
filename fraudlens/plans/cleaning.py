"""Typing raw text columns: money, zips, error lists, and joined analyst views.

Raw tables carry money and flags as text. These jobs read them into typed
columns with built-in expressions only, quarantine rows that cannot be read
instead of dropping them silently, and count rejects while writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fraudlens.functions.values import MONEY, error_kinds, money_value
from fraudlens.operators.dimensions import categories
from fraudlens.operators.labelled import distinct_transactions, resolved_labels
from fraudlens.sources.tables import TRANSACTION_COLUMNS

# Money text columns of the raw tables, by table.
MONEY_COLUMNS = {
    "transactions": ("amount",),
    "cards": ("credit_limit",),
    "users": ("per_capita_income", "yearly_income", "total_debt"),
}


def clean_money_columns(df: DataFrame, columns) -> DataFrame:
    """``df`` with the named money text columns read as decimal(18,2);
    unreadable values become null."""
    return df.withColumns({c: money_value(c, MONEY) for c in columns})


def write_clean_copy(df: DataFrame, table_name: str, columns, path: str) -> list[tuple]:
    """Write the cleaned copy of one table and count, during the same pass,
    the non-null and readable values of each money column."""
    obs = Observation()
    metrics = []
    for c in columns:
        metrics.append(F.count(c).alias(f"{c}__non_null"))
        metrics.append(F.count(money_value(c)).alias(f"{c}__parsed"))
    observed = df.observe(obs, *metrics)
    clean_money_columns(observed, columns).write.parquet(path)
    got = obs.get
    rows = []
    for c in columns:
        non_null, parsed = int(got[f"{c}__non_null"]), int(got[f"{c}__parsed"])
        rows.append((table_name, c, non_null, parsed, non_null - parsed))
    return rows


def typed_transactions(txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed, quarantine).

    typed: every row whose amount is null or readable, with amount as
    decimal(18,2), zip repaired (a trailing '.0' removed, left-padded to five
    digits) and errors as the list of its trimmed kinds. quarantine: the rows
    with unreadable amount text, raw values kept. Together they are exactly
    the input rows.
    """
    readable = F.col("amount").isNull() | money_value("amount").isNotNull()
    z = F.regexp_replace("zip", r"\.0$", "")
    zip_fixed = F.when(F.length(z) < 5, F.lpad(z, 5, "0")).otherwise(z)
    typed = txns.where(readable).withColumns(
        {"amount": money_value("amount"), "zip": zip_fixed, "errors": error_kinds("errors")}
    )
    quarantine = txns.where(~readable)
    return typed.select(*TRANSACTION_COLUMNS), quarantine.select(*TRANSACTION_COLUMNS)


def enriched_transactions(
    txns: DataFrame, labels: DataFrame, cards: DataFrame, users: DataFrame, mcc_codes: DataFrame
) -> DataFrame:
    """One typed row per transaction id with its label, card, category and
    holder attributes; missing matches give nulls and no row is dropped.

    Each dimension is reduced to the columns used; categories are broadcast
    (their size is bounded by the four-digit code), cards and holders are
    joined as adaptive execution decides from their runtime size.
    """
    d = distinct_transactions(txns).select(
        "id", "date", "client_id", "card_id", "merchant_id", "mcc", "merchant_state", "use_chip",
        money_value("amount").alias("amount"),
    )
    lab = resolved_labels(labels)
    card = cards.select(F.col("id").alias("_cid"), "card_brand", "card_type")
    person = users.select(F.col("id").alias("_uid"), "current_age", "gender")
    cats = categories(mcc_codes)
    out = (
        d.join(lab, d["id"] == lab["transaction_id"], "left")
        .join(card, F.col("card_id") == F.col("_cid"), "left")
        .join(cats, F.col("mcc") == F.col("mcc_code"), "left")
        .join(person, F.col("client_id") == F.col("_uid"), "left")
    )
    return out.select(
        "id", "date", "client_id", "card_id", "merchant_id", "mcc", "merchant_state", "use_chip", "amount",
        "is_fraud", "card_brand", "card_type", "merchant_category", "current_age", "gender",
    )
