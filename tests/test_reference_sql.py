"""Every query with reference SQL returns the same rows as DuckDB on that SQL."""

import inspect

import pytest

from marketlens import jobs
from marketlens.plans.sql import reference_sql

from oracle_compare import compare, duck

SQL = reference_sql()


def run_job(spark, name, location, scratch):
    fn = getattr(jobs, name)
    if "output" in inspect.signature(fn).parameters:
        return fn(spark, location, output=scratch)
    return fn(spark, location)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, scratch, name, sample):
    location = f"{data_dir}/{sample}"
    df = run_job(spark, name, location, scratch)
    rows = df.collect()
    con = duck(location)
    expected = con.execute(SQL[name]).fetchall()
    diffs = compare(rows, expected, df.columns)
    assert not diffs, "\n".join(diffs)
