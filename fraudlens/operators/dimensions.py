"""Joining facts to small dimension tables.

Two rules keep these joins cheap at any fact volume:

* Aggregate first. A report grouped by a dimension attribute (card brand,
  category description, holder age) is first reduced to one row per
  dimension key, then joined, then regrouped. The join input is then bounded
  by the dimension's size, not by the number of transactions.
* Broadcast only with a proven bound. ``bounded_broadcast`` counts the
  dimension and hints a broadcast only when it is within a row limit;
  otherwise adaptive execution chooses from runtime statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Merchant category codes are four-digit numbers, unique in their table, so
# the table can never exceed 10,000 rows.
MCC_CODE_LIMIT = 10_000


def bounded_broadcast(dim: DataFrame, max_rows: int) -> DataFrame:
    """``dim`` marked for broadcast when it has at most ``max_rows`` rows."""
    n = dim.count()
    return F.broadcast(dim) if n <= max_rows else dim


def categories(mcc_codes: DataFrame) -> DataFrame:
    """mcc_code and its description as merchant_category, ready to broadcast."""
    cats = mcc_codes.select("mcc_code", F.col("description").alias("merchant_category"))
    return bounded_broadcast(cats, MCC_CODE_LIMIT)
