"""Randomised libraries against a plain-Python model of the audit rules.

Titles, ids and numbers are drawn from small made-up pools full of dirty
values, so groups merge, ids are shared and texts fail to parse.
"""

import datetime as dt
import random
import re

import pytest

from fixtures import frames
from gapwatch import schemas
from gapwatch.operators.holdings import held_episodes
from gapwatch.plans.audit import audit

AS_OF = dt.date(2020, 6, 1)
NUM = re.compile(r"^[ \t]*([+-]?[0-9]+)[ \t]*\Z")


def parse(text, bits=32):
    m = NUM.match(text) if text is not None else None
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def parse_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def random_case(seed):
    rnd = random.Random(seed)
    titles = ["Able", "able", "Able ", None, "Baker"]
    sids = ["1", "2", " 1", "01", None, "x", "3"]
    seasons = ["1", "01", "0", "2", None, "S1", " 2"]
    numbers = ["1", "2", "3", "4", "5", "6", "07", None, "", "4-4", "9"]
    library = []
    for show in range(1, rnd.randint(2, 7)):
        title, sid = rnd.choice(titles), rnd.choice(sids)
        for k in range(rnd.randint(1, 3)):
            held = [rnd.choice(numbers[:7] if rnd.random() < 0.8 else numbers) for _ in range(rnd.randint(0, 6))]
            library.append((show, title, sid, show * 10 + k, rnd.choice(seasons), held))
    dates = ["2019-01-01", "2020-05-31", "2020-06-01", "2021-01-01", None, "", "TBA", "0000-00-00", "2019-02-30"]
    catalog_rows = []
    eid = 1
    for series in (1, 2, 3):
        for season in (0, 1, 2):
            if rnd.random() < 0.2:
                continue
            for _ in range(rnd.randint(0, 7)):
                lang = "en" if rnd.random() < 0.85 else "de"
                catalog_rows.append((eid, series, lang, season, eid, None, None, rnd.choice(dates),
                                     dt.datetime(2020, 1, 1)))
                eid += 1
    return library, catalog_rows


def model(library, catalog_rows):
    held = [(title, sid, season, number) for _, title, sid, _, season, numbers in library for number in numbers]
    groups = {}
    for title, sid, season, _ in held:
        g = groups.setdefault((title, season), {"n": 0, "sids": []})
        g["n"] += 1
        if sid is not None:
            g["sids"].append(sid)
    result, rejects = {}, {}
    for (title, season), g in groups.items():
        season_no = parse(season)
        if season_no is None:
            rejects[(title, season)] = "season"
            continue
        if season_no == 0:
            continue
        sid = min(g["sids"]) if g["sids"] else None
        series_no = parse(sid, 64)
        if series_no is None:
            rejects[(title, season)] = "series_id"
            continue
        rows = [c for c in catalog_rows if c[1] == series_no and c[2] == "en" and c[3] == season_no]
        if not rows:
            rejects[(title, season)] = "catalog"
            continue
        aired = sum(1 for c in rows if (parse_date(c[7]) or dt.date.max) < AS_OF)
        if g["n"] >= aired:
            continue
        found = [parse(n) for t, s, se, n in held if s == sid and se == season]
        if any(f is None for f in found):
            rejects[(title, season)] = "episode"
            continue
        result[(title, season)] = (g["n"], aired, sorted(set(range(1, aired + 1)) - set(found)))
    return result, rejects


@pytest.mark.parametrize("seed", range(6))
def test_audit_matches_model(spark, seed):
    library, catalog_rows = random_case(seed)
    lib, _ = frames(spark, library=library, orphan=None)
    catalog = spark.createDataFrame(catalog_rows, schemas.CATALOG_EPISODES)
    run = audit(held_episodes(lib), catalog, as_of=AS_OF)
    got = {(r.title, r.season): (r.local_episodes, r.aired_episodes, r.missing) for r in run.result.collect()}
    got_rejects = {(r.title, r.season): r.reason for r in run.rejects.collect()}
    want, want_rejects = model(library, catalog_rows)
    assert got == want
    assert got_rejects == want_rejects
    for _, _, missing in got.values():
        assert missing == sorted(set(missing))
