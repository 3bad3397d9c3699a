"""Queries without reference SQL, checked against brute-force Python versions."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import gapwatch.jobs as jobs


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _table(sf, name, cols=None):
    return pq.read_table(os.path.join(sf, f"{name}.parquet"), columns=cols).to_pylist()


def test_title_series_clusters_union_find(spark, sf):
    shows = _table(sf, "tvshow", ["c00", "c12"])
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in shows:
        if r["c00"] is not None:
            find(("t", r["c00"]))
            if r["c12"] is not None:
                a, b = find(("t", r["c00"])), find(("s", r["c12"]))
                parent[a] = b
    comps = defaultdict(list)
    for node in list(parent):
        comps[find(node)].append(node)
    want = set()
    for nodes in comps.values():
        titles = sorted(n[1] for n in nodes if n[0] == "t")
        series = [n for n in nodes if n[0] == "s"]
        for t in titles:
            want.add((t, titles[0], len(titles), len(series)))
    got = {tuple(r) for r in jobs.title_series_clusters(spark, sf).collect()}
    assert got == want


def test_approx_cardinalities_within_bounds(spark, sf):
    held = jobs.held_episodes(spark, sf)
    exact = held.selectExpr(
        "count(distinct title)", "count(distinct series_id)", "count(distinct title, season)",
    ).first()
    est = jobs.approx_library_cardinalities(spark, sf).first()
    from gapwatch.operators.holdings import held_episodes_with_ids
    from gapwatch.sources.library import read_parquet_library
    episodes = held_episodes_with_ids(read_parquet_library(spark, sf)).selectExpr("count(distinct id_episode)").first()[0]
    for e, x in zip(est, [*exact, episodes]):
        if x < 100:
            assert e == x
        else:
            assert abs(e - x) <= 0.05 * x


def test_heavy_series_exact(spark, sf):
    rows = _table(sf, "catalog_episodes", ["series_id"])
    n = len(rows)
    counts = Counter(r["series_id"] for r in rows)
    got = {r.series_id: r for r in jobs.catalog_heavy_series(spark, sf).collect()}
    for sid, c in counts.items():
        if c >= 0.01 * n:
            assert sid in got
        if c < 0.005 * n:
            assert sid not in got
    for sid, r in got.items():
        assert abs(r.rows_estimate - counts[sid]) <= 0.001 * n
        assert abs(r.share - r.rows_estimate / n) < 1e-12


def test_ratio_quantiles_rank_error(spark, sf):
    vals = sorted(
        r.local_episodes / r.aired_episodes
        for r in jobs.season_status(spark, sf).collect() if r.aired_episodes > 0
    )
    n = len(vals)
    got = jobs.completeness_ratio_quantiles(spark, sf).collect()
    assert [r.quantile for r in got] == [0.1, 0.25, 0.5, 0.75, 0.9]
    for r in got:
        assert r.ratio in vals
        lo = vals.index(r.ratio)
        hi = n - 1 - vals[::-1].index(r.ratio)
        target = r.quantile * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_latest_changes_brute_force(spark, sf):
    rows = _table(sf, "catalog_changes")
    distinct = {tuple(r.values()) for r in rows}
    best, versions = {}, Counter()
    for r in distinct:
        versions[r[0]] += 1
        if r[0] not in best or (r[8], r[9]) > (best[r[0]][8], best[r[0]][9]):
            best[r[0]] = r
    got = {r.episode_id: r for r in jobs.catalog_latest_changes(spark, sf).collect()}
    assert set(got) == set(best)
    for ep, r in got.items():
        assert r.versions == versions[ep]
        assert r.changed_at.replace(tzinfo=None) == best[ep][8].replace(tzinfo=None)
        assert r.received_at.replace(tzinfo=None) == best[ep][9].replace(tzinfo=None)


def test_audit_history_matches_single_date_audits(spark, sf):
    from gapwatch.plans.audit import audit
    from gapwatch.sources.catalog import read_catalog_episodes

    hist = {r.as_of: r for r in jobs.audit_history(spark, sf).collect()}
    assert len(hist) == 28
    held = jobs.held_episodes(spark, sf)
    catalog = read_catalog_episodes(spark, os.path.join(sf, "catalog_episodes.parquet"))
    for day in (dt.date(2000, 1, 1), dt.date(2015, 1, 1), dt.date(2027, 1, 1)):
        run = audit(held, catalog, as_of=day)
        res = run.result.collect()
        h = hist[day]
        assert h.checked == run.season_status.count()
        assert h.incomplete == len(res)
        assert h.missing_total == sum(len(r.missing) for r in res)
        assert h.rejected == run.rejects.count()


def test_audit_diff_brute_force(spark, sf):
    from gapwatch.plans.audit import audit
    from gapwatch.sources.catalog import read_catalog_episodes

    held = jobs.held_episodes(spark, sf)
    catalog = read_catalog_episodes(spark, os.path.join(sf, "catalog_episodes.parquet"))
    a = {(r.title, r.season): r for r in audit(held, catalog, as_of=jobs.DIFF_BEFORE).result.collect()}
    b = {(r.title, r.season): r for r in audit(held, catalog, as_of=jobs.AUDIT_DATE).result.collect()}
    want = {}
    for k in set(a) | set(b):
        if k not in b:
            want[k] = "resolved"
        elif k not in a:
            want[k] = "new"
        elif (a[k].aired_episodes, a[k].missing) != (b[k].aired_episodes, b[k].missing):
            want[k] = "changed"
    got = {(r.title, r.season): r.change for r in jobs.audit_diff(spark, sf).collect()}
    assert got == want
