"""Every report with reference SQL returns the same rows as DuckDB running that SQL.

The SQL is written independently of the Spark plans (joins and explicit
relabelling where the jobs use single-scan algebra, recursive queries where they
iterate), so agreement checks the algebra, not just the code path. Each report is
compared on the sf0.01 tables and on the odd tables, which hold NULLs, repeated
lines and repeated keys.
"""

from __future__ import annotations

import pytest

from aeromarket.plans import jobs
from aeromarket.plans.compare import diff_rows
from aeromarket.plans.reference_sql import available, reference_sql
from tests.conftest import data_dir, duckdb_over

REPORTS = available()


def test_every_sql_has_a_report():
    missing = [r for r in REPORTS if not callable(getattr(jobs, r, None))]
    assert missing == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_sql(spark, report, folder):
    path = data_dir(folder)
    df = getattr(jobs, report)(spark, path)
    actual = [tuple(r) for r in df.collect()]
    con = duckdb_over(path)
    expected = con.execute(reference_sql(report)).fetchall()
    columns = [d[0] for d in con.description]
    assert df.columns == columns
    only_actual, only_expected = diff_rows(actual, expected, places=6)
    assert not only_actual and not only_expected, (
        f"{sum(only_actual.values())} rows only in Spark, e.g. {list(only_actual)[:3]}; "
        f"{sum(only_expected.values())} only in SQL, e.g. {list(only_expected)[:3]}"
    )
