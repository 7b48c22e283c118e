"""Fraud-rate reports over labelled transactions.

Every report counts labelled rows (a transaction paired with each of its
label rows) and the ones flagged as fraud, and derives the rate
``100 * fraud_txns / total_txns`` rounded half away from zero to 4 places.
Reports grouped by a dimension attribute aggregate by the dimension key
first and join the small aggregate, so no join ever carries the full fact
volume except the label join itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.values import error_kinds, money_value, month_start, repaired_zip
from fraudlens.operators.dimensions import categories
from fraudlens.operators.labelled import fraud_rates, labelled_rows, top_by_rate

MIN_TXNS = 1000
TOP = 20


def _sum_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Pre-aggregate label multiplicities by keys (a map-side combine)."""
    return df.groupBy(*keys).agg(
        F.sum("label_rows").alias("label_rows"), F.sum("fraud_rows").alias("fraud_rows")
    )


def fraud_rate_overall(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """One row: labelled rows, fraud rows and the fraud rate."""
    return fraud_rates(labelled_rows(txns, labels), [])


def fraud_rate_by_category(
    txns: DataFrame, labels: DataFrame, mcc_codes: DataFrame, min_txns: int = MIN_TXNS, top: int = TOP
) -> DataFrame:
    """Top categories by rate. Codes sharing a description merge, and all
    codes missing from the category table form one null category."""
    by_code = _sum_counts(labelled_rows(txns, labels, ["mcc"]), ["mcc"])
    cats = categories(mcc_codes)
    named = by_code.join(cats, by_code["mcc"] == cats["mcc_code"], "left")
    rates = fraud_rates(named, ["merchant_category"])
    return top_by_rate(rates, ["merchant_category"], min_txns, top)


def fraud_rate_by_category_code(txns: DataFrame, labels: DataFrame, mcc_codes: DataFrame) -> DataFrame:
    """Rate per category code, codes sharing a description kept apart."""
    rates = fraud_rates(labelled_rows(txns, labels, ["mcc"]), ["mcc"])
    cats = categories(mcc_codes).withColumnRenamed("merchant_category", "description")
    named = rates.join(cats, rates["mcc"] == cats["mcc_code"], "left")
    return named.select("mcc", "description", "total_txns", "fraud_txns", "fraud_rate_pct").orderBy(
        F.col("fraud_rate_pct").desc_nulls_last(), F.col("mcc").asc_nulls_last()
    )


def fraud_rate_by_card(txns: DataFrame, labels: DataFrame, cards: DataFrame) -> DataFrame:
    """Rate per (card_brand, card_type) as stored; unknown cards are dropped."""
    by_card = _sum_counts(labelled_rows(txns, labels, ["card_id"]), ["card_id"])
    dims = cards.select("id", "card_brand", "card_type")
    joined = by_card.join(dims, by_card["card_id"] == dims["id"], "inner")
    rates = fraud_rates(joined, ["card_brand", "card_type"])
    return top_by_rate(rates, ["card_brand", "card_type"])


def fraud_rate_by_state(
    txns: DataFrame, labels: DataFrame, min_txns: int = MIN_TXNS, top: int = TOP
) -> DataFrame:
    """Top merchant states by rate; rows without a state are excluded."""
    lab = labelled_rows(txns.where(F.col("merchant_state").isNotNull()), labels, ["merchant_state"])
    return top_by_rate(fraud_rates(lab, ["merchant_state"]), ["merchant_state"], min_txns, top)


def fraud_rate_by_hour(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """Rate per hour of day of the (zone-free) transaction time."""
    lab = labelled_rows(txns, labels, [F.hour("date").cast("long").alias("hour_of_day")])
    return fraud_rates(lab, ["hour_of_day"]).orderBy("hour_of_day")


def monthly_fraud_trend(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """Monthly rates with a running fraud count that never resets.

    The running sum is a window over the monthly aggregate, whose size is
    bounded by the calendar span (120 rows for ten years), never by volume.
    """
    lab = labelled_rows(txns, labels, [month_start("date").alias("month")])
    monthly = fraud_rates(lab, ["month"])
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative_fraud", F.sum("fraud_txns").over(running).cast("long")).orderBy("month")


def fraud_rate_by_merchant(
    txns: DataFrame, labels: DataFrame, min_txns: int = MIN_TXNS, top: int = TOP
) -> DataFrame:
    """Top merchants by rate among merchants with enough labelled rows."""
    lab = labelled_rows(txns, labels, ["merchant_id"])
    return top_by_rate(fraud_rates(lab, ["merchant_id"]), ["merchant_id"], min_txns, top)


def fraud_rate_by_city(txns: DataFrame, labels: DataFrame, min_txns: int = MIN_TXNS, top: int = TOP) -> DataFrame:
    """Top (merchant_city, merchant_state) pairs by rate."""
    keys = ["merchant_city", "merchant_state"]
    lab = labelled_rows(txns, labels, keys)
    return top_by_rate(fraud_rates(lab, keys), keys, min_txns, top)


def fraud_rate_by_use_chip(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """Rate per payment method as stored."""
    lab = labelled_rows(txns, labels, ["use_chip"])
    return top_by_rate(fraud_rates(lab, ["use_chip"]), ["use_chip"])


def fraud_rate_by_error_type(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """Rate per authorisation error kind. A row counts once under each kind it
    lists and under the null kind when it lists none."""
    lab = labelled_rows(txns, labels, [F.array_distinct(error_kinds("errors")).alias("kinds")])
    exploded = lab.select(F.explode_outer("kinds").alias("error_kind"), "label_rows", "fraud_rows")
    return top_by_rate(fraud_rates(exploded, ["error_kind"]), ["error_kind"])


def fraud_rate_by_weekday_hour(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """Weekly heat map: day of week 1 (Monday) to 7 (Sunday) by hour of day."""
    lab = labelled_rows(
        txns,
        labels,
        [
            (F.weekday("date") + 1).cast("long").alias("day_of_week"),
            F.hour("date").cast("long").alias("hour_of_day"),
        ],
    )
    return fraud_rates(lab, ["day_of_week", "hour_of_day"]).orderBy("day_of_week", "hour_of_day")


def amount_band(value) -> F.Column:
    """Band of an amount value: refunds apart, then fixed money ranges."""
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(value < 0, "refund")
        .when(value < 10, "0-10")
        .when(value < 50, "10-50")
        .when(value < 100, "50-100")
        .when(value < 500, "100-500")
        .when(value < 1000, "500-1000")
        .otherwise("1000+")
    )


def fraud_rate_by_amount_band(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """Rate per amount band; unreadable amounts form a null band."""
    lab = labelled_rows(txns, labels, [amount_band(money_value("amount")).alias("amount_band")])
    return fraud_rates(lab, ["amount_band"])


def _by_holder(txns: DataFrame, labels: DataFrame, users: DataFrame) -> DataFrame:
    """Label multiplicities per card holder joined to holder attributes;
    holders missing from users are dropped."""
    by_client = _sum_counts(labelled_rows(txns, labels, ["client_id"]), ["client_id"])
    people = users.select("id", "current_age", "gender", "credit_score")
    return by_client.join(people, by_client["client_id"] == people["id"], "inner")


def fraud_rate_by_age_band(txns: DataFrame, labels: DataFrame, users: DataFrame) -> DataFrame:
    """Rate per holder age decade and gender."""
    joined = _by_holder(txns, labels, users).withColumn(
        "age_band", (F.floor(F.col("current_age") / 10) * 10).cast("long")
    )
    return fraud_rates(joined, ["age_band", "gender"]).orderBy(
        F.col("age_band").asc_nulls_last(), F.col("gender").asc_nulls_last()
    )


def fraud_rate_by_credit_score_band(txns: DataFrame, labels: DataFrame, users: DataFrame) -> DataFrame:
    """Rate per 50-point credit score band, in band order."""
    joined = _by_holder(txns, labels, users).withColumn(
        "score_band", (F.floor(F.col("credit_score") / 50) * 50).cast("long")
    )
    return fraud_rates(joined, ["score_band"]).orderBy(F.col("score_band").asc_nulls_last())


def fraud_rate_by_card_traits(txns: DataFrame, labels: DataFrame, cards: DataFrame) -> DataFrame:
    """Rate per (has_chip, card_on_dark_web, card_type) as stored."""
    keys = ["has_chip", "card_on_dark_web", "card_type"]
    by_card = _sum_counts(labelled_rows(txns, labels, ["card_id"]), ["card_id"])
    dims = cards.select("id", *keys)
    joined = by_card.join(dims, by_card["card_id"] == dims["id"], "inner")
    return fraud_rates(joined, keys).orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def fraud_rate_by_pin_age(txns: DataFrame, labels: DataFrame, cards: DataFrame) -> DataFrame:
    """Rate per years between the last PIN change and the charge."""
    lab = labelled_rows(txns, labels, ["card_id", F.year("date").alias("txn_year")])
    by_card_year = _sum_counts(lab, ["card_id", "txn_year"])
    dims = cards.select("id", "year_pin_last_changed")
    joined = by_card_year.join(dims, by_card_year["card_id"] == dims["id"], "inner").withColumn(
        "pin_age_years", (F.col("txn_year") - F.col("year_pin_last_changed")).cast("long")
    )
    return fraud_rates(joined, ["pin_age_years"]).orderBy(F.col("pin_age_years").asc_nulls_last())


def fraud_rate_by_year(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """Rate per calendar year, in year order."""
    lab = labelled_rows(txns, labels, [F.year("date").cast("long").alias("year")])
    return fraud_rates(lab, ["year"]).orderBy("year")


def daily_fraud_counts(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled and fraud counts per calendar day, for monitoring."""
    lab = labelled_rows(txns, labels, [F.to_date("date").alias("day")])
    return fraud_rates(lab, ["day"]).select("day", "total_txns", "fraud_txns").orderBy("day")


def category_month_rollup(txns: DataFrame, labels: DataFrame, mcc_codes: DataFrame) -> DataFrame:
    """Counts per (category, month) with category subtotals and a grand total,
    which is there even if nothing is labelled.

    ``rollup`` computes the levels from one pre-aggregated input; grouping ids
    tell a subtotal's null month from a real null.
    """
    lab = labelled_rows(txns, labels, ["mcc", month_start("date").alias("month")])
    by_code = _sum_counts(lab, ["mcc", "month"])
    cats = categories(mcc_codes)
    named = by_code.join(cats, by_code["mcc"] == cats["mcc_code"], "left")
    sums = [
        F.coalesce(F.sum("label_rows"), F.lit(0)).cast("long").alias("total_txns"),
        F.coalesce(F.sum("fraud_rows"), F.lit(0)).cast("long").alias("fraud_txns"),
    ]
    rolled = named.rollup("merchant_category", "month").agg(*sums, F.grouping_id().alias("_gid")).where("_gid < 3")
    level = F.when(F.col("_gid") == 0, "category_month").otherwise("category")
    groups = rolled.select(level.alias("level"), "merchant_category", "month", "total_txns", "fraud_txns")
    none = F.lit(None)
    total = by_code.agg(*sums).select(
        F.lit("all").alias("level"), none.cast("string").alias("merchant_category"), none.cast("date").alias("month"), "total_txns", "fraud_txns"
    )
    return groups.unionByName(total)


def fraud_rate_by_zip_prefix(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """Rate per first three digits of the merchant's zip, repaired as in
    ``repaired_zip``; rows without a readable zip are left out."""
    lab = labelled_rows(txns, labels, [F.substring(repaired_zip("zip"), 1, 3).alias("zip_prefix")])
    return top_by_rate(fraud_rates(lab.where(F.col("zip_prefix").isNotNull()), ["zip_prefix"]), ["zip_prefix"])


# Payment methods as written in use_chip, with the column prefix each gets.
PAYMENT_METHODS = (("swipe", "Swipe Transaction"), ("chip", "Chip Transaction"), ("online", "Online Transaction"))


def state_use_chip_pivot(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """Per merchant state, labelled and fraud counts pivoted by payment method.

    Conditional sums express the pivot with its fixed value list in a single
    aggregate, so no extra pass discovers the pivot values.
    """
    lab = labelled_rows(txns, labels, ["merchant_state", "use_chip"])
    aggs = []
    for prefix, text in PAYMENT_METHODS:
        hit = F.col("use_chip") == text
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col("label_rows"))), F.lit(0)).cast("long").alias(f"{prefix}_txns"))
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col("fraud_rows"))), F.lit(0)).cast("long").alias(f"{prefix}_fraud"))
    return lab.groupBy("merchant_state").agg(*aggs)
