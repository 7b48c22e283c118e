"""Every query with DuckDB SQL beside it returns the same rows as DuckDB running it,
on the regular tables and on the odd tables (nulls, repeats, dirty text)."""

from __future__ import annotations

from pathlib import Path

import pytest

from fraudlens import jobs
from tests.helpers import duck, same_rows, spark_rows

SQL_DIR = Path(jobs.__file__).parent / "plans" / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))

# Jobs that write a day-partitioned table (one folder per calendar day) are
# checked on the odd tables only, which carry the nulls and repeats.
DAY_TABLE_JOBS = {
    "build_curated_transactions",
    "date_range_scan",
    "curated_matches_raw",
    "incremental_day_load",
    "publish_curated_version",
    "refresh_warehouse",
    "stream_curated_ingest",
    "stream_card_velocity_alerts",
    "stream_daily_state_counts",
}
CASES = [(n, f) for n in NAMES for f in ("sf0.01", "odd") if f == "odd" or n not in DAY_TABLE_JOBS]


@pytest.mark.parametrize(("name", "folder_name"), CASES)
def test_matches_sql(spark, data_root, name, folder_name):
    folder = f"{data_root}/{folder_name}"
    sql = (SQL_DIR / f"{name}.sql").read_text()
    want_cols, want = duck(folder, sql)
    got_cols, got = spark_rows(getattr(jobs, name)(spark, folder))
    assert got_cols == want_cols
    assert len(got) == len(want)
    ordered = "ORDER BY" in sql.upper().rsplit(")", 1)[-1]
    assert same_rows(got, want, ordered=ordered), (got[:5], want[:5])
