"""Rings of defrauded cards that were used at the same merchants at about the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.values import fraud_flag
from fraudlens.operators.graph import connected_groups
from fraudlens.operators.labelled import distinct_transactions
from fraudlens.operators.ordered import carry_last


def fraud_rings(txns: DataFrame, labels: DataFrame, work: str, window_days: int = 30, together_hours: int = 24) -> DataFrame:
    """Every card with a fraud, and the ring of cards it belongs to.

    Cards are linked when both were used in person at one merchant within
    ``together_hours``, in the ``window_days`` before each card's first fraud.
    Of a merchant's visits in order of time, it is enough to link each with the one
    before: two visits close in time have only closer ones between them. So a busy
    merchant gives as many links as visits, and its visits are ordered month by
    month. ``work`` is a new folder for what the rounds store.

    Returns card_id, first_fraud, ring_id (the smallest card_id) and ring_cards.
    """
    spark = txns.sparkSession
    fraud = labels.where(fraud_flag("is_fraud")).select(F.col("transaction_id").alias("id")).distinct()
    txns.select("id", "card_id", "date").join(fraud, "id").groupBy("card_id").agg(F.min("date").alias("first_fraud")).write.parquet(f"{work}/first")
    first = spark.read.parquet(f"{work}/first")
    visits = txns.where(F.col("use_chip") != "Online Transaction").select("id", "card_id", "merchant_id", "date").join(first, "card_id")
    start = F.col("first_fraud") - F.make_interval(days=F.lit(window_days))
    visits = distinct_transactions(visits.where((F.col("date") >= start) & (F.col("date") < F.col("first_fraud"))))
    last = F.struct(F.col("card_id").alias("card"), F.col("date").alias("at"))
    near = carry_last(visits.select("id", "card_id", "merchant_id", "date"), ["merchant_id"], ["date", "id"], last, "last")
    near = near.where(F.col("date") <= F.col("last.at") + F.make_interval(hours=F.lit(together_hours)))
    links = near.select("card_id", F.col("last.card").alias("other")).where("card_id != other")
    rings = connected_groups(links, f"{work}/rings").select(F.col("node").alias("card_id"), "group")
    ring = first.join(rings, "card_id", "left").select("card_id", "first_fraud", F.coalesce("group", "card_id").alias("ring_id"))
    sizes = ring.groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_cards"))
    return ring.join(sizes, "ring_id").select("card_id", "first_fraud", "ring_id", "ring_cards")
