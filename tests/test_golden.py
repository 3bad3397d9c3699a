"""The edge-case fixture end to end: report bytes, totals and failing inputs."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from fixtures import AS_OF, CATALOG, EXPECTED_CSV, LIBRARY, frames
from gapwatch.operators.holdings import held_episodes
from gapwatch.plans.audit import AuditRejected, audit
from gapwatch.plans import report
from gapwatch.plans.report import current_report, write_report_csv


def run(spark, library=LIBRARY, catalog=CATALOG, orphan=(999, "1", "3")):
    lib, cat = frames(spark, library, orphan, catalog)
    return audit(held_episodes(lib), cat, as_of=AS_OF, language="en")


def read_csv_bytes(spark, path):
    parts = sorted(glob.glob(os.path.join(current_report(spark, path), "part-*")))
    return b"".join(open(p, "rb").read() for p in parts)


def test_report_bytes(spark, tmp_path):
    out = str(tmp_path / "report")
    write_report_csv(run(spark), out, single_file=True)
    assert read_csv_bytes(spark, out).decode("utf-8") == EXPECTED_CSV


def test_totals(spark):
    t = run(spark).totals.first().asDict()
    assert t == {"groups": 13, "checked": 12, "incomplete": 9, "rejected": 0}


def test_result_types_and_values(spark):
    rows = {(r.title, r.season): r for r in run(spark).result.collect()}
    assert rows[("Alpha", "1")].missing == [3, 5]
    assert rows[("Foxtrot", "1")].missing == []
    assert rows[("Echo", "1")].aired_episodes == 3  # smallest series id text wins
    assert ("Bravo", "1") not in rows  # a repeat hides the gap: rows are counted
    assert ("Hotel", "1") not in rows  # nothing aired


def test_empty_library_gives_header_only(spark, tmp_path):
    res = run(spark, library=[], orphan=None)
    assert res.totals.first().asDict() == {"groups": 0, "checked": 0, "incomplete": 0, "rejected": 0}
    out = str(tmp_path / "empty")
    write_report_csv(res, out, single_file=True)
    assert read_csv_bytes(spark, out).decode() == "Title,Season (Local/Available),Missing\r\n"


def _replace(library, title, season, new):
    return [(*r[:5], new(r[5])) if (r[1], r[4]) == (title, season) else r for r in library]


@pytest.mark.parametrize("bad", ["x", "", None])
def test_bad_season_text_rejects(spark, bad):
    lib = [(*r[:4], bad, r[5]) if r[3] == 31 else r for r in LIBRARY]
    res = run(spark, library=lib)
    assert [r.reason for r in res.rejects.collect()] == ["season"]


@pytest.mark.parametrize("bad", ["", None])
def test_bad_series_id_rejects(spark, bad):
    lib = [(r[0], r[1], bad, *r[3:]) if r[1] == "Charlie" else r for r in LIBRARY]
    assert [r.reason for r in run(spark, library=lib).rejects.collect()] == ["series_id"]


def test_specials_without_series_id_are_not_rejected(spark):
    lib = LIBRARY + [(50, "Kilo", "", 501, "0", ["1"])]
    res = run(spark, library=lib)
    assert res.rejects.count() == 0
    assert res.result.count() == 9


@pytest.mark.parametrize("bad", ["x", None])
def test_bad_episode_in_incomplete_season_rejects(spark, bad):
    lib = _replace(LIBRARY, "Alpha", "1", lambda held: ["1", "2", bad])
    rejects = run(spark, library=lib).rejects.collect()
    assert [(r.title, r.season, r.reason) for r in rejects] == [("Alpha", "1", "episode")]


def test_bad_episode_in_complete_season_is_ignored(spark):
    lib = _replace(LIBRARY, "Alpha", "2", lambda held: ["1", "x"])
    res = run(spark, library=lib)
    assert res.rejects.count() == 0 and res.result.count() == 9


def test_missing_catalog_season_rejects(spark):
    cat = [c for c in CATALOG if (c[0], c[2]) != (103, 1)]
    assert [r.reason for r in run(spark, catalog=cat).rejects.collect()] == ["catalog"]


def test_rejects_keep_the_earlier_report(spark, tmp_path):
    out = str(tmp_path / "report")
    write_report_csv(run(spark), out, single_file=True)
    cat = [c for c in CATALOG if (c[0], c[2]) != (103, 1)]
    with pytest.raises(AuditRejected):
        write_report_csv(run(spark, catalog=cat), out, single_file=True)
    assert read_csv_bytes(spark, out).decode("utf-8") == EXPECTED_CSV


def test_a_failed_write_keeps_the_earlier_report(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "report")
    assert current_report(spark, out) is None
    write_report_csv(run(spark), out)
    whole = report.report_records

    def breaks_off(result):
        fails = F.when(F.col("position") == 5, F.raise_error(F.lit("disk full"))).otherwise(F.col("record"))
        return whole(result).withColumn("record", fails)

    monkeypatch.setattr(report, "report_records", breaks_off)
    with pytest.raises(Exception, match="disk full"):
        write_report_csv(run(spark), out)
    assert read_csv_bytes(spark, out).decode("utf-8") == EXPECTED_CSV
    monkeypatch.undo()
    write_report_csv(run(spark, library=[], orphan=None), out)
    assert read_csv_bytes(spark, out).decode("utf-8").count("\r\n") == 1


def test_scheduled_report_fails_on_dirty_library(spark, data_root, tmp_path):
    import gapwatch.jobs as jobs

    out = str(tmp_path / "scheduled")
    with pytest.raises(AuditRejected):
        jobs.scheduled_audit_report(spark, os.path.join(data_root, "sf0.001"), out)
    assert not os.path.exists(out)
