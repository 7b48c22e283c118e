"""How many tasks share the rows of a table that is joined or counted by id."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

# Stored bytes whose rows one task takes, under a million transactions.
TASK_BYTES = 16 << 20
UNKNOWN_BYTES = 1 << 62


def stored_bytes(df: DataFrame) -> int:
    """Bytes of the stored tables that ``df`` reads; tables of unknown size count as none."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    return sum(size for size in sizes if size < UNKNOWN_BYTES)


def tasks_for(*tables: DataFrame) -> int:
    """Number of partitions for rows of ``tables`` that are dealt out by id.

    Ids are near unique and close together, so they take a few bytes each while
    they are shuffled and some fifty times as much in a join or a count. Left
    alone, Spark merges partitions by their shuffled bytes until one task holds
    gigabytes. This number follows the input instead, so the memory of a task does not.
    """
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(cores, ceil(sum(map(stored_bytes, tables)) / TASK_BYTES))


def shared_out(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` if its files are too few for its size, else as it is."""
    tasks = ceil(stored_bytes(df) / TASK_BYTES)
    return df.repartition(tasks, *keys) if tasks > df.rdd.getNumPartitions() else df
