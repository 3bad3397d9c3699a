"""Row order of the report and of the per-season listing, which row hashes cannot check."""

import os

from pyspark.sql import functions as F

import gapwatch.jobs as jobs
from fixtures import AS_OF, frames
from gapwatch.operators.holdings import held_episodes, order_episodes
from gapwatch.operators.ranking import with_position
from gapwatch.plans.audit import audit
from gapwatch.plans.report import order_by_title, report_rows


def test_report_order_on_fixture(spark):
    lib, cat = frames(spark)
    res = audit(held_episodes(lib), cat, as_of=AS_OF).result
    titles = [(r[0], r[1].split(" ")[0]) for r in report_rows(res).collect()]
    assert titles == [
        ("Alpha", "1"), ("Charlie", "1"), ("Delta", "1"), ("Echo", "1"), ("Foxtrot", "1"),
        ("Foxtrot HD", "1"), ('Golf, "The" Show', "1"), ("India", "01"), ("India", "1"),
    ]
    pos = {(r.title, r.season): r.position for r in order_by_title(res).collect()}
    assert pos[("Alpha", "1")] == 1 and pos[("India", "1")] == 9


def test_positions_are_a_total_order(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    rows = jobs.order_by_title(spark, path).collect()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    key = {}
    for r in rows:
        key[r.position] = (r.title is not None, r.title or "", r.season)
    ordered = [key[p] for p in sorted(key)]
    # binary title order with NULL first; 'Zebra' precedes 'apple'
    assert [k[:2] for k in ordered] == sorted(k[:2] for k in ordered)


def test_with_position_across_many_ranges(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k"))
    out = with_position(df, [F.col("k")], num_ranges=13).collect()
    assert all(r.position == r.k + 1 for r in out)


def test_order_episodes_text_order(spark):
    rows = [
        (1, "B", "7", 10, "1", ["9", "10", "2"]),
        (2, "A", "7", 20, "1", ["3", "3"]),
        (3, "C", "8", 30, "1", ["1"]),
    ]
    lib, _ = frames(spark, library=rows, orphan=None)
    out = order_episodes(held_episodes(lib), "7", "1").orderBy("position").collect()
    assert [(r.position, r.title, r.episode) for r in out] == [
        (1, "A", "3"), (2, "A", "3"), (3, "B", "10"), (4, "B", "2"), (5, "B", "9"),
    ]
