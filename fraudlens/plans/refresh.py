"""Loading raw tables into the warehouse, the full refresh, and the stored
fraud reports.

Every table write goes to a new version folder and is published with a
commit file (``fraudlens.sources.warehouse``), so a stopped or failed run
never leaves a half-written table, and rerunning simply publishes a fresh
complete version: the result equals one clean run.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators.labelled import labelled_rows
from fraudlens.plans import amounts, layout, reports
from fraudlens.plans.gate import assert_fraud_rate
from fraudlens.sources import warehouse
from fraudlens.sources.tables import RAW_SCHEMAS, REFRESH_TABLES, path_exists, read_csv, table_path


def _write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` and return its row count, counted during the write."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return int(obs.get["rows"])


def read_source(spark: SparkSession, uri: str, name: str = "") -> DataFrame:
    """A raw source as delivered: Parquet, or CSV for ``.csv`` paths, typed if
    ``name`` is one of the raw tables."""
    if uri.endswith(".csv") or uri.endswith(".csv.gz"):
        return read_csv(spark, uri, RAW_SCHEMAS.get(name))
    return spark.read.parquet(uri)


def load_table(spark: SparkSession, source: str, table: str) -> int:
    """Copy one source whole into a new published version of ``table``."""
    df = read_source(spark, source, table.rstrip("/").rpartition("/")[2])
    name, path = warehouse.new_version_path(table)
    n = _write_counted(df, path)
    warehouse.publish(spark, table, name)
    return n


def load_raw_tables(spark: SparkSession, manifest: Sequence[tuple[str, str]], warehouse_root: str) -> DataFrame:
    """Load each (source, table_name) pair, replacing the table whole.

    A missing source is skipped with a warning and leaves any earlier table of
    that name untouched. One row per pair: table_name, status, row_count.
    """
    rows = []
    for source, name in manifest:
        if not path_exists(spark, source):
            warnings.warn(f"source {source} for table {name} does not exist; skipped", stacklevel=2)
            rows.append((name, "skipped", None))
            continue
        rows.append((name, "loaded", load_table(spark, source, f"{warehouse_root}/{name}")))
    return spark.createDataFrame(rows, "table_name string, status string, row_count bigint")


def refresh_warehouse(
    spark: SparkSession, source_dir: str, warehouse_root: str, low: float = 0.10, high: float = 0.20
) -> DataFrame:
    """Load the five raw tables, each ``<name>.parquet`` or ``<name>.csv``, build the curated table from the copied
    transactions, then gate the run on the fraud rate.

    Returns (table_name, row_count) for the five copies and
    transactions_curated. A failed gate raises ValueError stating the rate
    after all tables are written.
    """
    counts = []
    for name in REFRESH_TABLES:
        forms = (table_path(source_dir, name), f"{source_dir}/{name}.csv")
        source = next((f for f in forms if path_exists(spark, f)), None)
        if source is None:
            raise FileNotFoundError(f"refresh needs {forms[0]} or {forms[1]}")
        counts.append((name, load_table(spark, source, f"{warehouse_root}/{name}")))
    txns = warehouse.read_current(spark, f"{warehouse_root}/transactions")
    curated_table = f"{warehouse_root}/transactions_curated"
    name, path = warehouse.new_version_path(curated_table)
    layout.write_layout(layout.curated_rows(txns), path)
    # Counted from the written files' footers: the range partitioning samples
    # its input in a separate pass, so an in-flight count would see rows twice.
    n = spark.read.parquet(path).count()
    warehouse.publish(spark, curated_table, name)
    counts.append(("transactions_curated", n))
    labels = warehouse.read_current(spark, f"{warehouse_root}/fraud_labels")
    assert_fraud_rate(labelled_rows(warehouse.read_current(spark, curated_table), labels), low, high)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# The columns the seven stored reports need from a labelled row.
SHARED_COLUMNS = ("mcc", "card_id", "merchant_state", "date", "amount")


def run_fraud_reports(
    spark: SparkSession,
    txns: DataFrame,
    labels: DataFrame,
    cards: DataFrame,
    mcc_codes: DataFrame,
    warehouse_root: str,
) -> DataFrame:
    """Compute the seven core reports from one shared labelled table and
    store each as its own table. Returns (report_name, row_count).

    The label join runs once; its result is written to the warehouse work
    area and every report reads that copy, which also cuts the lineage.
    """
    base_path = f"{warehouse_root}/_labelled/{warehouse.new_version_path('x')[0]}"
    labelled_rows(txns, labels, SHARED_COLUMNS).write.parquet(base_path)
    base = spark.read.parquet(base_path)
    built = {
        "fraud_rate_overall": reports.fraud_rate_overall(base, None),
        "fraud_rate_by_category": reports.fraud_rate_by_category(base, None, mcc_codes),
        "fraud_rate_by_card": reports.fraud_rate_by_card(base, None, cards),
        "fraud_rate_by_state": reports.fraud_rate_by_state(base, None),
        "fraud_rate_by_hour": reports.fraud_rate_by_hour(base, None),
        "amount_by_label": amounts.amount_by_label(base, None),
        "monthly_fraud_trend": reports.monthly_fraud_trend(base, None),
    }
    rows = []
    for name, df in built.items():
        table = f"{warehouse_root}/{name}"
        version, path = warehouse.new_version_path(table)
        n = _write_counted(df, path)
        warehouse.publish(spark, table, version)
        rows.append((name, n))
    return spark.createDataFrame(rows, "report_name string, row_count bigint")
