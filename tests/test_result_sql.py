"""Every query with result SQL returns the rows that SQL states, on real and odd data."""

from __future__ import annotations

import pytest

from client_marts import jobs, steps
from client_marts.plans import sql as result_sql
from tests.oracle import assert_same_rows, duckdb_result

ORDERED = {"period_revenue_sorted"}


@pytest.mark.parametrize("name", result_sql.available())
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_result_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    expected = duckdb_result(result_sql.load(name), data_dir)
    job = getattr(jobs, name, None) or getattr(steps, name)
    got = job(spark, data_dir)
    assert_same_rows(got, expected, rel_tol=1e-7, abs_tol=1e-9, ordered=name in ORDERED)
