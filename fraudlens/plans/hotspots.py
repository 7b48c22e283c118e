"""Fraud hotspots: combinations of attributes with far more fraud than each attribute explains."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.values import rate_pct
from fraudlens.operators.dimensions import categories
from fraudlens.operators.labelled import labelled_rows

ATTRIBUTES = ("merchant_category", "card_brand", "card_type", "merchant_state", "hour_of_day")


def _segments(txns: DataFrame, labels: DataFrame, cards: DataFrame, mcc_codes: DataFrame, min_txns: int) -> DataFrame:
    """Counts of every combination of fixed attributes with enough labelled rows; null means not fixed.

    The rows are first counted per full combination, whose number is bounded by
    the attributes' values, so the cube never sees single transactions.
    """
    lab = labelled_rows(txns, labels, ["mcc", "card_id", "merchant_state", F.hour("date").cast("long").alias("hour_of_day")])
    dims = cards.select(F.col("id").alias("_card"), "card_brand", "card_type")
    by_code = lab.join(dims, lab["card_id"] == dims["_card"], "left").groupBy("mcc", *ATTRIBUTES[1:])
    by_code = by_code.agg(F.sum("label_rows").alias("total"), F.sum("fraud_rows").alias("fraud"))
    cats = categories(mcc_codes)
    named = by_code.join(cats, by_code["mcc"] == cats["mcc_code"], "left")
    cube = named.cube(*ATTRIBUTES).agg(
        F.sum("total").alias("total_txns"), F.sum("fraud").alias("fraud_txns"), *(F.grouping(a).alias(f"_free_{a}") for a in ATTRIBUTES)
    )
    # A null that the cube did not put there is a missing value, which no segment fixes.
    valued = reduce(lambda x, y: x & y, ((F.col(f"_free_{a}") == 1) | F.col(a).isNotNull() for a in ATTRIBUTES))
    return cube.where((F.col("total_txns") >= min_txns) & valued).select(*ATTRIBUTES, "total_txns", "fraud_txns")


def fraud_hotspots(
    txns: DataFrame, labels: DataFrame, cards: DataFrame, mcc_codes: DataFrame, path: str, min_txns: int = 1000, times: int = 2
) -> DataFrame:
    """Segments whose fraud rate is at least ``times`` that of every broader group.

    A segment fixes one to five attributes; leaving one of them out gives a
    broader group, which has at least as many rows and so is never cut by
    ``min_txns``. Rates are compared as products of counts, without rounding.
    The segments are stored under ``path``, as each is read again as a broader group.
    """
    _segments(txns, labels, cards, mcc_codes, min_txns).write.parquet(path)
    segments = txns.sparkSession.read.parquet(path)
    without = [
        F.when(F.col(a).isNotNull(), F.struct(*(F.lit(None).cast(segments.schema[b].dataType).alias(b) if a == b else F.col(b) for b in ATTRIBUTES)))
        for a in ATTRIBUTES
    ]
    narrow = segments.where("fraud_txns > 0").withColumn("_broad", F.explode(F.array_compact(F.array(*without))))
    broad = segments.select(*(F.col(a).alias(f"_b_{a}") for a in ATTRIBUTES), F.col("total_txns").alias("_total"), F.col("fraud_txns").alias("_fraud"))
    same = reduce(lambda x, y: x & y, (F.col(f"_broad.{a}").eqNullSafe(F.col(f"_b_{a}")) for a in ATTRIBUTES))
    wide = lambda c: F.col(c).cast("decimal(18,0)")
    above = wide("fraud_txns") * wide("_total") >= wide("_fraud") * wide("total_txns") * times
    judged = narrow.join(broad, same).groupBy(*ATTRIBUTES, "total_txns", "fraud_txns").agg(F.bool_and(above).alias("hot"))
    return judged.where("hot").select(*ATTRIBUTES, "total_txns", "fraud_txns", rate_pct("fraud_txns", "total_txns").alias("fraud_rate_pct"))
