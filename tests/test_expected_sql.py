"""Each job that SQL can state matches its DuckDB query of the expected result on the test tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

import wattlake.plans as plans
from wattlake.plans import energy, enrichment, history, scores, usage
from tests.helpers import rows_of, spark_rows

SQL_DIR = Path(plans.__file__).parent / "sql"
SQL_FILES = sorted(SQL_DIR.glob("*.sql"))
TABLES = ["usage_daily", "model_catalog", "score_files", "energy_readings"]


def job(name: str):
    for module in (usage, energy, scores, enrichment, history):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return rows_of(con.execute(sql).fetchall())


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, data_root, sql_file, which):
    data_dir = f"{data_root}/{which}"
    got = job(sql_file.stem)(spark, data_dir)
    expected = duck_rows(data_dir, sql_file.read_text())
    actual = spark_rows(got)
    assert len(actual) == len(expected)
    assert actual == expected
