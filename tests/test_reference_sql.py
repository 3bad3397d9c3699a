"""Each job with reference SQL must return the same rows as that SQL run by DuckDB."""

import os

import pytest

import gapwatch.jobs as jobs
from compare import diff, duck, duck_rows, spark_rows
from gapwatch.plans import reference_sql

CASES = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(reference_sql)
    if name.endswith("_SQL") and name.isupper()
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, tables, name):
    path, con = tables
    got = spark_rows(getattr(jobs, name)(spark, path))
    want = duck_rows(con, getattr(reference_sql, name.upper() + "_SQL"))
    assert got == want, diff(got, want)
