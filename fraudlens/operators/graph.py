"""Groups of nodes that links connect, for link tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(links: DataFrame, work: str, most_rounds: int = 60) -> DataFrame:
    """``node`` and ``group``, the smallest node it is connected with, for every node of the links.

    ``links`` has two columns of one type. Every node points at the smallest node it knows of. In
    each round it takes over what its neighbours point at, and then what that
    node points at itself, so the distance covered doubles. A round is a minimum per node,
    summed up before its shuffle, and two joins; its result is stored under ``work``, a new folder.
    """
    spark = links.sparkSession
    a, b = links.columns
    known = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    both = known.select(F.col(a).alias("node"), F.col(b).alias("other")).unionByName(known.select(F.col(b).alias("node"), F.col(a).alias("other")))
    both.distinct().write.parquet(f"{work}/links")
    both = spark.read.parquet(f"{work}/links")
    both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("group")).write.parquet(f"{work}/round-0")
    current = spark.read.parquet(f"{work}/round-0")
    for i in range(1, most_rounds):
        offered = both.join(current.toDF("other", "group"), "other").select("node", "group")
        # A node also tells the one it pointed at about a smaller one that it has found.
        nearer = current.unionByName(offered).groupBy("node").agg(F.min("group").alias("found"))
        moved = current.join(nearer, "node")
        told = moved.select(F.col("group").alias("node"), "found").unionByName(moved.select("node", "found"))
        told = told.groupBy("node").agg(F.min("found").alias("found"))
        jumped = told.join(told.toDF("found", "next"), "found", "left").select("node", F.least("found", "next").alias("group"))
        jumped.write.parquet(f"{work}/round-{i}")
        following = spark.read.parquet(f"{work}/round-{i}")
        changed = following.join(current.toDF("node", "before"), "node").where(F.col("group") != F.col("before"))
        current = following
        if changed.isEmpty():
            return current
    raise RuntimeError(f"links did not settle in {most_rounds} rounds")
