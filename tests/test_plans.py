"""The audit stays in the JVM and prunes its scans."""

import os
import re

import pytest

import gapwatch.jobs as jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_audit_plan_has_no_python_or_cartesian(spark, data_root):
    plan = _plan(jobs.completeness_audit(spark, os.path.join(data_root, "sf0.01")))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_catalog_scan_is_pruned_and_filtered(spark, data_root):
    df = jobs.aired_counts(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(df)
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(language,en)" in pushed and "IsNotNull(season)" in pushed
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<series_id:bigint,language:string,season:int,first_aired:string>"


@pytest.mark.parametrize("job", ["audit_diff", "exact_gap_audit", "out_of_range_holdings", "upcoming_episodes", "held_by_play_state", "catalog_series_status",
                                 "next_to_watch", "library_backlog"])
def test_the_library_is_read_once(spark, data_root, monkeypatch, job):
    """Plans read ``episodeview`` at most once, checkpoints included."""
    scans, frame = [], type(spark.range(1))
    checkpoint = frame.checkpoint

    def watched(df, *args):
        scans.append(_plan(df))
        return checkpoint(df, *args)

    monkeypatch.setattr(frame, "checkpoint", watched)
    scans.append(_plan(getattr(jobs, job)(spark, os.path.join(data_root, "sf0.01"))))
    # Only the episode view has both columns.
    assert len(re.findall(r"FileScan parquet \[[^]]*idSeason#[^]]*c12#", "\n".join(scans))) == 1


def test_numbers_are_gathered_for_incomplete_seasons_only(spark, data_root):
    plan = _plan(jobs.join_found(spark, os.path.join(data_root, "sf0.01")))
    lists = plan.index("collect_list")
    assert "LeftSemi" in plan[lists:]
