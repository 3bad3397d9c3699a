"""The merged catalog: the rows it holds, and that a later feed leaves untouched buckets alone."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

import gapwatch.jobs as jobs
from compare import norm, spark_rows
from gapwatch import schemas
from gapwatch.plans.audit import audit


def plain_merge(tables_dir, until=None):
    """The catalog after its change feed, by a dictionary of the newest version of each episode."""
    read = lambda name: [tuple(norm(v) for v in r.values()) for r in pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()]
    snapshot = {r[0]: r for r in read("catalog_episodes")}
    newest = {i: ((r[8], dt.datetime.min), r) for i, r in snapshot.items()}
    for i, series, language, season, number, name, aired, op, changed, received in read("catalog_changes"):
        if until is None or changed <= until:
            absolute = snapshot[i][5] if i in snapshot else None
            row = None if op == "delete" else (i, series, language, season, number, absolute, name, aired, changed)
            # Changes of the same instant are ordered by their values, None first.
            order = (changed, received, *[(v is not None, v) for v in (op, series, language, season, number, aired, name)])
            if i not in newest or order >= newest[i][0]:
                newest[i] = (order, row)
    return {r for _, r in newest.values() if r is not None}


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_merged_snapshots_equal_a_plain_merge(spark, sf):
    merged = plain_merge(sf)
    for _ in range(2):
        assert set(spark_rows(jobs.catalog_snapshot_merge(spark, sf))) == merged
    instant = jobs.SNAPSHOT_INSTANT.replace(tzinfo=None)
    earlier = plain_merge(sf, instant)
    assert earlier != merged and set(spark_rows(jobs.catalog_snapshot_as_of(spark, sf))) == earlier


def test_audit_of_the_current_catalog(spark, sf):
    rows = [(*r[:8], r[8]) for r in plain_merge(sf)]
    catalog = spark.createDataFrame(rows, schemas.CATALOG_EPISODES)
    want = audit(jobs.held_episodes(spark, sf), catalog, as_of=jobs.AUDIT_DATE).result
    assert spark_rows(jobs.completeness_audit_current_catalog(spark, sf)) == spark_rows(want)
