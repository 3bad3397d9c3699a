"""Acting on the audit's findings: repaired numbers, similar names and episodes to acquire.

All shows, files and episodes are made up for the tests.
"""

import datetime as dt
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from gapwatch import schemas
from gapwatch.operators.holdings import held_episodes
from gapwatch.operators.matching import similar_names
from gapwatch.operators.repair import read_quarantined_episodes, read_repaired_episodes, repaired_episodes, write_repaired_library
from gapwatch.plans.acquisition import episodes_to_acquire
from gapwatch.plans.audit import audit
from gapwatch.sources.library import Library

AS_OF = dt.date(2020, 6, 1)
T0 = dt.datetime(2020, 1, 1)


def catalog(spark, rows):
    """Catalog rows from (id, series, season, number, name, date)."""
    return spark.createDataFrame([(i, s, "en", season, n, None, name, date, T0) for i, s, season, n, name, date in rows], schemas.CATALOG_EPISODES)


def library(spark, episodes):
    """One show, series 5, with season rows 1 and 0; episodes are (id, season row, season text, episode text, file)."""
    return Library(
        spark.createDataFrame([(1, "Show", "5")], schemas.TVSHOW),
        spark.createDataFrame([(10, 1, 1), (11, 1, None)], schemas.SEASONS),
        spark.createDataFrame([(*e, None, None) for e in episodes], schemas.EPISODE_FILES))


FILES = [
    # (season text, episode text, season row, file) and (season, episode, state)
    ("1", " 02", 10, "x.S09E09.mkv", 1, 2, "kept"),
    ("S1", "4-4", 10, "Show.s01e04.mkv", 1, 4, "repaired"),
    (None, "5", 10, "a.mkv", 1, 5, "repaired"),
    ("1", "", 10, "Show S01E0007 S01E08", 1, 7, "repaired"),
    ("1", None, 10, "XS01E09.S01E10x.S01E11E12-S01E13", 1, 13, "repaired"),
    ("1", None, 10, "é" "S01E14É", 1, 14, "repaired"),
    ("1", None, 10, "S01E99999999999 S01E02", 1, None, "quarantined"),
    ("1", "?", 10, "S1 E2", 1, None, "quarantined"),
    ("", "3", 11, "S01E03", None, 3, "quarantined"),
]


def test_numbers_are_recovered_and_the_rest_set_aside(spark, tmp_path):
    lib = library(spark, [(i, row, season, episode, name) for i, (season, episode, row, name, *_) in enumerate(FILES)])
    rows = repaired_episodes(lib)
    assert {r.id_episode: (r.season_no, r.episode_no, r.state) for r in rows.collect()} == {i: f[4:] for i, f in enumerate(FILES)}
    path = str(tmp_path / "repaired")
    write_repaired_library(rows, path)
    usable, aside = read_repaired_episodes(spark, path), read_quarantined_episodes(spark, path)
    assert {(r.id_episode, r.season, r.episode) for r in aside.collect()} == {(i, f[0], f[1]) for i, f in enumerate(FILES) if f[6] == "quarantined"}
    # An audit that unreadable values stop runs on the repaired rows.
    aired = catalog(spark, [(n, 5, 1, n, None, "2019-01-01") for n in range(1, 15)])
    assert audit(held_episodes(lib), aired, as_of=AS_OF).rejects.count() > 0
    run = audit(usable, aired, as_of=AS_OF)
    assert run.rejects.count() == 0
    assert [r.missing for r in run.result.collect()] == [[1, 3, 6, 8, 9, 10, 11, 12]]


def test_nothing_to_repair(spark, tmp_path):
    path = str(tmp_path / "empty")
    write_repaired_library(repaired_episodes(library(spark, [])), path)
    assert read_repaired_episodes(spark, path).count() == read_quarantined_episodes(spark, path).count() == 0


def plain_words(name):
    return {w.lower() for w in re.findall(r"[^\W_]+", re.sub(r"\[[^\]]*\]", " ", name or ""))}


def test_similar_names_equal_all_pairs(spark):
    chance = random.Random(4)
    words = ["the", "The", "of", "Café", "cafe", "night", "Люди", "2", "king", "queen's", "house", "[x y]", "-"]
    left = [(i, " ".join(chance.choices(words, k=chance.randint(0, 6)))) for i in range(150)] + [(900, None), (901, "[only this]"), (902, "a b")]
    right = [(i, ", ".join(chance.choices(words, k=chance.randint(0, 6)))) for i in range(150)] + [(900, None), (901, "A B c"), (902, "a [b] c d")]
    found = similar_names(spark.createDataFrame(left, "i int, name string"), spark.createDataFrame(right, "j int, other string"), "name", "other")
    want = {}
    for (i, a), (j, b) in itertools.product(left, right):
        shared, either = len(plain_words(a) & plain_words(b)), len(plain_words(a) | plain_words(b))
        if shared and 3 * shared >= 2 * either:
            want[i, j] = shared / either
    rows = found.collect()
    assert len(rows) == len(want) and {(r.i, r.j): r.similarity for r in rows} == want
    assert want[902, 901] == 2 / 3
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("reverse", [False, True])
def test_episodes_to_acquire_with_ties(spark, reverse):
    lib = library(spark, [(1, 10, "1", "1", None), (2, 10, "01", "x", None), (3, 10, "?", "3", None)])
    rows = [
        (1, 5, 1, 1, "held", "2019-01-01"), (9, 5, 1, 2, "late", "2019-03-01"), (8, 5, 1, 2, "second id", "2019-02-01"),
        (7, 5, 1, 2, "first", "2019-02-01"), (6, 5, 1, 3, "unread text fills no gap", "2019-01-01"), (5, 5, 2, 1, None, "2019-01-01"),
        (4, 5, 0, 1, "special", "2019-01-01"), (3, 5, 1, 4, "future", "2020-06-01"), (2, 6, 1, 1, "other series", "2019-01-01"),
        (10, 5, None, 5, "no season", "2019-01-01"), (11, 5, 1, None, "no number", "2019-01-01"), (12, 5, 1, 6, "no date", "0000-00-00"),
    ]
    names = spark.createDataFrame([(5, "de", "Sendung", None, None, None, T0), (5, "en", "Show", None, None, None, T0)] * 2, schemas.CATALOG_SERIES)
    found = episodes_to_acquire(held_episodes(lib), catalog(spark, rows[::-1] if reverse else rows), names, AS_OF)
    assert [tuple(r) for r in found.orderBy("season", "episode_number").collect()] == [
        (5, 1, 2, "Show", 7, "first", dt.date(2019, 2, 1)), (5, 1, 3, "Show", 6, "unread text fills no gap", dt.date(2019, 1, 1)),
        (5, 2, 1, "Show", 5, None, dt.date(2019, 1, 1))]
    assert found.where(F.col("series_name") != "Show").count() == 0
