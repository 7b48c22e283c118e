"""A table in day partitions whose small files can be merged while it is read.

Appends leave every day with one more small file each. Files cannot be swapped
for others in one step, so the table lists what counts::

    <table>/data/part=<part>/txn_date=<day>/...   files of one append or merge
    <table>/days/...                              a versioned table: which parts hold each day

A write adds a part, and only the next version of the list makes readers see it.
The list is published by one empty file (``fraudlens.sources.warehouse``), so
readers see a day's old files or its new ones. A write that stops leaves a part
that no list names. Writers at the same time do not lose each other's rows: one of them fails.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.sources import warehouse

DAYS = "txn_date date, part string"
MOST_ROWS = 1_000_000
NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for rows without a day


def _listed(spark: SparkSession, table: str) -> DataFrame:
    """The parts of every day; none for a new table."""
    version = warehouse.current_version(spark, f"{table}/days")
    return spark.read.schema(DAYS).parquet(version) if version else spark.createDataFrame([], DAYS)


def _publish(spark: SparkSession, table: str, days: DataFrame, seen: str | None) -> None:
    """Publish a new list made from version ``seen``, unless another writer was faster."""
    name, path = warehouse.new_version_path(f"{table}/days")
    days.coalesce(1).write.parquet(path)
    if warehouse.current_version(spark, f"{table}/days") != seen:
        raise RuntimeError(f"{table} was changed at the same time; run again")
    warehouse.publish(spark, f"{table}/days", name)


def _write_part(rows: DataFrame, table: str) -> str:
    part = f"p{uuid.uuid4().hex}"
    rows.write.partitionBy("txn_date").parquet(f"{table}/data/part={part}")
    return part


def _tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def append_days(rows: DataFrame, table: str, order: tuple[str, ...]) -> None:
    """Add rows, which have ``txn_date``: one file for each day, sorted by ``order``."""
    spark = rows.sparkSession
    seen = warehouse.current_version(spark, f"{table}/days")
    before = _listed(spark, table)
    # A stated number of tasks, as adaptive execution would let a single one write all days of a small append.
    part = _write_part(rows.repartition(_tasks(spark), "txn_date").sortWithinPartitions("txn_date", *order), table)
    written = spark.read.parquet(f"{table}/data/part={part}").select("txn_date").distinct()
    _publish(spark, table, before.unionByName(written.withColumn("part", F.lit(part))), seen)


def _days_in(spark: SparkSession, folder: str) -> set[str]:
    """Names of the day folders of a part."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return {s.getPath().getName().partition("=")[2] for s in found if s.isDirectory()}


def read_days(spark: SparkSession, table: str, days: DataFrame | None = None) -> DataFrame:
    """The table's rows, or those of the listed ``days``. Filters on ``txn_date`` skip files."""
    listed: dict[str, set[str]] = {}
    for r in (_listed(spark, table) if days is None else days).collect():  # one short row for each day and part
        listed.setdefault(r.part, set()).add(str(r.txn_date) if r.txn_date else NO_DAY)
    if not listed:
        raise FileNotFoundError(f"{table} has no such days")
    rows = spark.read.option("basePath", f"{table}/data").parquet(*(f"{table}/data/part={p}" for p in listed))
    day = f"coalesce(string(txn_date), '{NO_DAY}')"
    wanted = []
    for part, own in listed.items():
        others = _days_in(spark, f"{table}/data/part={part}") - own
        # Both kinds of list are on partition columns, so files of other days are never opened; the shorter one is used.
        shorter = f" and {day} in {_texts(own)}" if len(own) < len(others) else f" and {day} not in {_texts(others)}"
        wanted.append(f"(part = '{part}'{shorter if others else ''})")
    return rows.where(" or ".join(wanted)).drop("part")


def _texts(values: set[str]) -> str:
    return "(" + ", ".join(f"'{v}'" for v in sorted(values)) + ")"


def _files(rows: DataFrame) -> DataFrame:
    """Rows and files of each day."""
    per_file = rows.groupBy("txn_date", F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("n"))
    return per_file.groupBy("txn_date").agg(F.sum("n").alias("row_count"), F.count("*").alias("files"))


def merge_small_files(spark: SparkSession, table: str, order: tuple[str, ...], most_rows: int = MOST_ROWS) -> DataFrame:
    """Rewrite days of several files, so that each day of up to ``most_rows`` rows is one file.

    Larger days get a file for each ``most_rows`` rows, if those are fewer than they have.
    Other days stay untouched, so one more run rewrites nothing. Rows are sorted by ``order`` in
    each file and none is changed or lost. Returns txn_date, row_count, files_before and files_after.
    """
    seen = warehouse.current_version(spark, f"{table}/days")
    listed = _listed(spark, table)
    before = _files(read_days(spark, table)).collect()  # one row a day
    wanted = [(r.txn_date, -(-r.row_count // most_rows)) for r in before if r.files > -(-r.row_count // most_rows)]
    after = {r.txn_date: r.files for r in before}
    if wanted:
        merged = spark.createDataFrame(wanted, "txn_date date, count bigint")
        same_day = listed["txn_date"].eqNullSafe(merged["txn_date"])
        rows = read_days(spark, table, listed.join(F.broadcast(merged), same_day, "left_semi"))
        rows = rows.join(F.broadcast(merged.withColumnRenamed("txn_date", "_day")), F.col("txn_date").eqNullSafe(F.col("_day"))).drop("_day")
        # Rows with equal sort keys stay together, so each file of a large day holds some of its keys.
        file = F.pmod(F.xxhash64(*order), F.col("count"))
        part = _write_part(rows.repartition(_tasks(spark), "txn_date", file).drop("count").sortWithinPartitions("txn_date", *order), table)
        others = listed.join(F.broadcast(merged), same_day, "left_anti")
        _publish(spark, table, others.unionByName(merged.select("txn_date", F.lit(part).alias("part"))), seen)
        new = spark.read.option("basePath", f"{table}/data").parquet(f"{table}/data/part={part}")
        after |= {r.txn_date: r.files for r in _files(new).collect()}
    out = [(r.txn_date, r.row_count, r.files, after[r.txn_date]) for r in before]
    return spark.createDataFrame(out, "txn_date date, row_count bigint, files_before bigint, files_after bigint")
