"""Amount profiles of fraudulent against legitimate charges.

The profile is grouped by the label's flag (true, false or null). Each
transaction row appears once per label row, so rows are first expanded by
their label multiplicity per flag; that product is what the counts and ranks
are defined over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.values import mean_money, money_value
from fraudlens.operators.labelled import labelled_rows

# Rank accuracy of the approximate median: the sketch answers within
# n / MEDIAN_ACCURACY ranks of the true median.
MEDIAN_ACCURACY = 1_000


def flag_rows(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """is_fraud and amount value, one row per (transaction row, label row)."""
    lab = labelled_rows(txns, labels, [money_value("amount").alias("amount")])
    per_flag = F.explode(
        F.array(
            F.struct(F.lit(True).alias("is_fraud"), F.col("fraud_rows").alias("w")),
            F.struct(F.lit(False).alias("is_fraud"), F.col("legit_rows").alias("w")),
            F.struct(F.lit(None).cast("boolean").alias("is_fraud"), F.col("unknown_rows").alias("w")),
        )
    ).alias("f")
    split = lab.select("amount", per_flag).where(F.col("f.w") > 0)
    # Label copies are rare; expanding them restores the exact multiset.
    return split.select(
        F.col("f.is_fraud").alias("is_fraud"),
        F.explode(F.array_repeat(F.col("amount"), F.col("f.w").cast("int"))).alias("amount"),
    )


def _profile(rows: DataFrame, median) -> DataFrame:
    return rows.groupBy("is_fraud").agg(
        F.count(F.lit(1)).alias("txns"),
        mean_money(F.sum("amount"), F.count("amount")).alias("avg_amount"),
        median.alias("median_amount"),
        F.max("amount").cast("double").alias("max_amount"),
    )


def amount_by_label(txns: DataFrame, labels: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Count, mean, approximate median and maximum amount per fraud flag.

    The median comes from a mergeable quantile sketch built during the
    partial aggregation, so memory per group is bounded by ``accuracy``.
    """
    med = F.percentile_approx("amount", 0.5, accuracy).cast("double")
    return _profile(flag_rows(txns, labels), med)


def lower_median(values: DataFrame, key: str, value: str) -> DataFrame:
    """Exact lower median per group: the smallest v with at least half of the
    group's non-null values at most v.

    Values are first counted per distinct (group, value), so the ranking
    window runs over distinct amounts, bounded by the money domain rather
    than by the number of rows.
    """
    hist = values.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("c"))
    ordered = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(key)
    ranked = hist.select(
        key, value, F.sum("c").over(ordered).alias("cum"), F.sum("c").over(whole).alias("n")
    )
    return ranked.where(F.col("cum") * 2 >= F.col("n")).groupBy(key).agg(F.min(value).alias("median"))


def amount_by_label_exact(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """The amount profile with the exact lower median, for reconciling the
    approximate report."""
    rows = flag_rows(txns, labels)
    profile = _profile(rows, F.lit(None).cast("double"))
    med = lower_median(rows, "is_fraud", "amount")
    joined = profile.join(med, profile["is_fraud"].eqNullSafe(med["is_fraud"]), "left")
    return joined.select(
        profile["is_fraud"],
        "txns",
        "avg_amount",
        F.col("median").cast("double").alias("median_amount"),
        "max_amount",
    )
