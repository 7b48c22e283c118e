"""Connected components of a link table, by alternating star contractions.

Each step hangs the neighbours of a node on the smallest of them, first those
larger than the node, then those smaller. Links stay as many or become fewer,
the diameter shrinks quickly, and at the end every node is linked with the
smallest of its component and nothing else. No step gathers a component: each
is a minimum per node, which is summed up before the shuffle, and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.session import checkpoint_root

MOST_ROUNDS = 60


def saved(table: DataFrame) -> DataFrame:
    """The table computed once and read from the shared checkpoint folder from then on."""
    spark = table.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return table.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links``' two columns with at least one link to another.

    ``component`` is the smallest node reachable. Links with a null, links of a
    node with itself and repeated links add nothing. Nodes may have any type
    that can be ordered.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    large_first = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull() & (a != b))
    edges = saved(large_first.distinct())
    before = None
    for _ in range(MOST_ROUNDS):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        moved = hung.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        edges = saved(moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        # The links are settled when a round changes none of them.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
    raise RuntimeError(f"links did not settle in {MOST_ROUNDS} rounds")
