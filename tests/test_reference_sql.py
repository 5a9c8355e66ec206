"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from hazardlens.plans import queries, reference_sql
from tests.conftest import as_bag, data_root

TABLES = ("storm_files", "storm_details", "census_vulnerability", "tract_shapes")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
def test_job_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    df = getattr(queries, name)(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, reference_sql.ALL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert as_bag(df.collect()) == as_bag(expected)
