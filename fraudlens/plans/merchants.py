"""What is known about merchants over time: changes of their category, and how many cards use them."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.functions.values import month_start, repaired_zip
from fraudlens.operators.dimensions import categories
from fraudlens.operators.labelled import distinct_transactions
from fraudlens.plans.sketches import THETA_LG_ENTRIES


def merchant_category_drift(txns: DataFrame) -> DataFrame:
    """Months in which a merchant's category code differs from that of its
    latest earlier month with transactions.

    The code of a month is the one that most of its transactions carry, of
    equally frequent ones the smallest, so a few stray codes are no change.
    Counting comes first; what is ordered are a merchant's months.
    """
    d = distinct_transactions(txns).select("merchant_id", month_start("date").alias("month"), "mcc")
    counts = d.groupBy("merchant_id", "month", "mcc").agg(F.count(F.lit(1)).alias("n"))
    usual = counts.groupBy("merchant_id", "month").agg(F.max_by("mcc", F.struct("n", -F.col("mcc"))).alias("mcc"))
    earlier = F.lag("mcc").over(Window.partitionBy("merchant_id").orderBy("month"))
    changed = usual.withColumn("previous_mcc", earlier).where(F.col("previous_mcc") != F.col("mcc"))
    return changed.select("merchant_id", "month", "previous_mcc", "mcc")


def merchant_table(txns: DataFrame, mcc_codes: DataFrame) -> DataFrame:
    """One row per merchant: its usual place and category, and how often it occurs.

    City, state and repaired zip make a place. The most frequent place and code
    win, of equally frequent ones that with the lowest transaction id.
    Transactions are counted per merchant, place and code before merchants are compared.
    """
    place = F.struct("merchant_city", "merchant_state", repaired_zip("zip").alias("zip"))
    d = distinct_transactions(txns).select("id", "merchant_id", place.alias("place"), "mcc")
    counts = d.groupBy("merchant_id", "place", "mcc").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))

    def usual(column: str) -> DataFrame:
        each = counts.groupBy("merchant_id", column).agg(F.sum("n").alias("n"), F.min("first").alias("first"))
        most = F.max_by(column, F.struct("n", -F.col("first"))).alias(column)
        return each.groupBy("merchant_id").agg(most, F.count(F.lit(1)).alias(f"{column}s"), F.sum("n").alias("txns"))

    known = usual("place").join(usual("mcc").select("merchant_id", "mcc"), "merchant_id")
    cats = categories(mcc_codes)
    named = known.join(cats, known["mcc"] == cats["mcc_code"], "left")
    return named.select("merchant_id", "place.*", "places", "mcc", "merchant_category", "txns")


def store_daily_cards(txns: DataFrame, path: str) -> None:
    """Store, for each merchant and day of ``txns``, the number of transactions and a sketch of the cards.

    A sketch holds at most ``2**THETA_LG_ENTRIES`` hashes, however many cards
    were used. Every load is a part of its own and counts for all days that it has, so
    loading a day again replaces it. Copies of a transaction share its day, so give whole days.
    """
    d = distinct_transactions(txns).select("merchant_id", "card_id", F.to_date("date").alias("txn_date"))
    daily = d.groupBy("merchant_id", "txn_date").agg(
        F.count(F.lit(1)).alias("txns"), F.theta_sketch_agg("card_id", THETA_LG_ENTRIES).alias("cards")
    )
    in_order = daily.repartitionByRange("txn_date", "merchant_id").sortWithinPartitions("txn_date", "merchant_id")
    in_order.write.parquet(f"{path}/load={time.time_ns()}")


def stored_days(spark: SparkSession, path: str) -> DataFrame:
    """The summaries of every day from the latest load that has the day."""
    parts = spark.read.parquet(path)
    latest = parts.groupBy("txn_date").agg(F.max("load").alias("load"))
    return parts.join(latest, ["txn_date", "load"]).drop("load")


def active_cards(spark: SparkSession, path: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Transactions and approximate distinct cards of each merchant from ``start`` to before ``end``, from stored days only."""
    days = stored_days(spark, path)
    if start is not None:
        days = days.where(F.col("txn_date") >= F.lit(start).cast("date"))
    if end is not None:
        days = days.where(F.col("txn_date") < F.lit(end).cast("date"))
    merged = days.groupBy("merchant_id").agg(F.sum("txns").alias("txns"), F.theta_union_agg("cards", THETA_LG_ENTRIES).alias("cards"))
    return merged.select("merchant_id", "txns", F.theta_sketch_estimate("cards").cast("long").alias("cards"))


def merchant_active_cards(spark: SparkSession, path: str) -> DataFrame:
    """Per merchant and month with transactions: their number, and the approximate
    distinct cards of the month and of the twelve months that end with it.

    Estimates are exact for up to ``2**THETA_LG_ENTRIES`` cards and have a
    standard error of 1.6 percent above. Every month's sketch also goes to the eleven months after it.
    """
    days = stored_days(spark, path)
    monthly = days.groupBy("merchant_id", F.trunc("txn_date", "month").alias("month")).agg(
        F.sum("txns").alias("txns"), F.theta_union_agg("cards", THETA_LG_ENTRIES).alias("cards")
    )
    later = F.explode(F.expr("sequence(month, add_months(month, 11), interval 1 month)"))
    year = monthly.select("merchant_id", "cards", later.alias("month")).groupBy("merchant_id", "month")
    year = year.agg(F.theta_union_agg("cards", THETA_LG_ENTRIES).alias("year_cards"))
    estimate = lambda c: F.theta_sketch_estimate(c).cast("long")
    return monthly.join(year, ["merchant_id", "month"]).select(
        "merchant_id", "month", "txns", estimate("cards").alias("cards_month"), estimate("year_cards").alias("cards_12m")
    )
