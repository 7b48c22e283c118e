"""How far each month's transactions moved away from those of the year before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.values import money_value, month_start
from fraudlens.operators.labelled import distinct_transactions
from fraudlens.plans.reports import amount_band


def transaction_mix_drift(txns: DataFrame) -> DataFrame:
    """Per month and attribute, the total variation distance between the month's
    values and those of the twelve months before: 0 for equal shares, 1 when no value is in both.

    Transactions are counted per month and value first. Each count then also goes
    to the twelve months after it, so no month reads a year of transactions.
    Distances are summed as whole numbers; only the last step divides.
    """
    text = lambda c: c.cast("string")
    values = {
        "use_chip": F.col("use_chip"),
        "mcc": text(F.col("mcc")),
        "merchant_state": F.col("merchant_state"),
        "hour": text(F.hour("date")),
        "amount_band": amount_band(money_value("amount")),
    }
    pairs = F.array(*(F.struct(F.lit(name).alias("attribute"), value.alias("value")) for name, value in values.items()))
    each = distinct_transactions(txns).where("date is not null").select(month_start("date").alias("month"), F.inline(pairs))
    counts = each.groupBy("month", "attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    # One row for the month itself, and one for each month that looks back on it.
    seen = counts.select("month", "attribute", "value", "n", F.explode(F.sequence(F.lit(0), F.lit(12))).alias("later"))
    own = F.sum(F.when(F.col("later") == 0, F.col("n")).otherwise(0))
    prior = F.sum(F.when(F.col("later") > 0, F.col("n")).otherwise(0))
    both = seen.groupBy(F.add_months("month", F.col("later")).alias("month"), "attribute", "value").agg(own.alias("own"), prior.alias("prior"))
    totals = both.groupBy("month", "attribute").agg(F.sum("own").alias("txns"), F.sum("prior").alias("prior_txns"))
    totals = totals.where("txns > 0 and prior_txns > 0")
    wide = lambda c: F.col(c).cast("decimal(18,0)")
    apart = F.sum(F.abs(wide("own") * wide("prior_txns") - wide("prior") * wide("txns")))
    summed = both.join(totals, ["month", "attribute"]).groupBy("month", "attribute", "txns", "prior_txns").agg(apart.alias("apart"))
    distance = F.col("apart").cast("double") / (2 * F.col("txns").cast("double") * F.col("prior_txns").cast("double"))
    return summed.select("month", "attribute", "txns", "prior_txns", distance.alias("distance"))
