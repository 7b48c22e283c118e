"""Approximate aggregates with stated error bounds.

Each uses a summary built per partition and merged after the shuffle (theta
sketches, histograms, counts), so a merchant or category holding a large share
of all rows never needs its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.values import MONEY, money_value
from fraudlens.operators.dimensions import categories
from fraudlens.operators.labelled import distinct_transactions

# Theta sketch size: 2**12 retained hashes. Below that many distinct values
# the sketch holds every hash and its estimate is exact; above it the relative
# standard error is about 1/sqrt(4096), 1.6%, so a 10% bound is over six
# standard errors away.
THETA_LG_ENTRIES = 12

# Cents per coarse step of the amount histogram.
COARSE_CENTS = 4096

QUANTILES = ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"))


def approx_distinct_cards_by_merchant(txns: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Per merchant: exact transaction count and a theta-sketch estimate of
    its distinct cards."""
    d = distinct_transactions(txns).select("merchant_id", "card_id")
    return d.groupBy("merchant_id").agg(
        F.count(F.lit(1)).cast("long").alias("txns"),
        F.theta_sketch_estimate(F.theta_sketch_agg("card_id", lg_entries)).cast("long").alias("cards_approx"),
    )


def nearest_rank_quantiles(values: DataFrame, key: str, value: str, quantiles=QUANTILES) -> DataFrame:
    """Number of values and quantiles per group of money values: for each q the
    value at rank round(q * n) (1 to n), the rank nearest to q * n.

    Values are counted per distinct (group, value). A coarse histogram tells in
    which step each rank falls, so only the distinct values of those steps are
    ordered, and a group of any size is never ordered whole.
    """
    step = F.floor(F.col(value) * 100 / COARSE_CENTS)
    fine = values.groupBy(key, value).agg(F.count(value).alias("c")).withColumn("step", F.coalesce(step, F.lit(0)))
    coarse = fine.groupBy(key, "step").agg(F.sum("c").alias("c"))
    earlier = Window.partitionBy(key).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    coarse = coarse.withColumns(
        {"before": F.coalesce(F.sum("c").over(earlier), F.lit(0)), "n": F.sum("c").over(Window.partitionBy(key))}
    )
    ranks = F.array(*(F.greatest(F.lit(1), F.least("n", F.floor(F.col("n") * q + 0.5))) for q, _ in quantiles))
    asked = coarse.select(F.col(key).alias("_key"), F.col("step").alias("_step"), "before", "n", "c", F.posexplode(ranks).alias("q", "rank"))
    asked = asked.where((F.col("rank") > F.col("before")) & (F.col("rank") <= F.col("before") + F.col("c"))).drop("c")
    inside = fine.join(asked, F.col(key).eqNullSafe(F.col("_key")) & (F.col("step") == F.col("_step")))
    upto = Window.partitionBy(key, "q").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = inside.withColumn("upto", F.col("before") + F.sum("c").over(upto)).where("upto >= rank")
    picks = [F.min(F.when(F.col("q") == i, F.col(value))).alias(name) for i, (_, name) in enumerate(quantiles)]
    found = reached.groupBy(key).agg(*picks).withColumnRenamed(key, "_key")
    sizes = coarse.groupBy(key).agg(F.sum("c").alias("n"))
    return sizes.join(found, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")


def approx_amount_quantiles_by_category(txns: DataFrame, mcc_codes: DataFrame) -> DataFrame:
    """50th, 90th and 99th percentile of amounts per category description, at
    the nearest rank (codes sharing a description merge; unknown codes form the
    null category)."""
    d = distinct_transactions(txns).select("mcc", money_value("amount").alias("amt"))
    cats = categories(mcc_codes)
    named = d.join(cats, d["mcc"] == cats["mcc_code"], "left").select("merchant_category", "amt")
    found = nearest_rank_quantiles(named, "merchant_category", "amt")
    return found.select("merchant_category", F.col("n").cast("long").alias("n"), *(F.col(name).cast(MONEY) for _, name in QUANTILES))


def approx_heavy_hitter_merchants(txns: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants holding at least ``share`` of all rows, with their counts.

    Rows are counted per merchant before the shuffle, so what is sent grows
    with the merchants and not with the rows; the total is summed from the
    same counts.
    """
    per = txns.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("txns_approx"))
    total = per.select(F.sum("txns_approx")).scalar()
    return per.where(F.col("merchant_id").isNotNull() & (F.col("txns_approx") >= F.lit(share) * total))
