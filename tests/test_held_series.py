"""What happens to the held series: next episodes, backlog, catalog changes and the catalog's numbers.

All shows, files and episodes are made up for the tests.
"""

import datetime as dt

import pytest

from gapwatch import schemas
from gapwatch.operators.holdings import held_episodes, held_episodes_with_ids
from gapwatch.operators.renumbering import read_misnumbered_episodes, read_renumbered_episodes, write_renumbered_library
from gapwatch.plans.acquisition import library_backlog, next_to_watch
from gapwatch.plans.audit import audit
from gapwatch.sources.library import Library

AS_OF = dt.date(2020, 6, 1)
T0 = dt.datetime(2020, 1, 1)


def day(month, number=1, year=2020):
    return dt.datetime(year, month, number, 12)


def library(spark, rows, schema):
    """Shows 1 and 2 both carry series 5, show 3 carries series 6; each has one season row, ten times its id."""
    return Library(
        spark.createDataFrame([(1, "Show", "5"), (2, "Show [copy]", " 5"), (3, "Other", "6")], schemas.TVSHOW),
        spark.createDataFrame([(10, 1, 1), (20, 2, 1), (30, 3, 1)], schemas.SEASONS),
        spark.createDataFrame(rows, schema))


def catalog(spark, rows):
    """Catalog rows from (id, series, season, number, absolute number, name, date)."""
    return spark.createDataFrame([(i, s, "en", season, n, absolute, name, date, T0) for i, s, season, n, absolute, name, date in rows], schemas.CATALOG_EPISODES)


@pytest.mark.parametrize("reverse", [False, True])
def test_next_to_watch(spark, reverse):
    files = [
        (1, 10, "1", "2", None, 1, day(3)), (2, 20, "01", "3", None, None, day(3)),  # played at the same time under two titles
        (3, 10, "2", "9", None, 5, None), (4, 10, "0", "7", None, 1, day(5)), (5, 10, "S2", "1", None, 1, day(5)),
        (6, 20, "2", "2", None, None, None), (7, 30, "1", "1", None, 1, day(1)),
    ]
    files = (files + files[:2])[::-1] if reverse else files
    rows = [(i, 5, 1, i, None, "seen", "2019-01-01") for i in (1, 2, 3)] + [
        (4, 5, 1, 4, None, "no date", None), (5, 5, 2, 17, None, "later", "2019-01-01"), (9, 5, 2, 2, None, "second", "2019-03-01"),
        (8, 5, 2, 2, None, "first", "2019-02-01"), (7, 5, 2, 1, None, "future", "2020-06-01"), (10, 6, 1, 1, None, "the only one", "2019-01-01")]
    held = held_episodes_with_ids(library(spark, files, schemas.EPISODE_FILES), "lastPlayed")
    names = spark.createDataFrame([(5, "en", "Show", None, None, None, T0)], schemas.CATALOG_SERIES)
    found = next_to_watch(held, catalog(spark, rows), names, AS_OF).collect()
    assert [tuple(r) for r in found] == [(5, "Show", 1, 3, 2, 2, "first", dt.date(2019, 2, 1), True)]


def test_backlog_by_month(spark):
    rows = [(1, 5, 1, 1, None, None, "2019-12-31"), (2, 5, 1, 2, None, None, "2020-03-01"), (3, 5, 1, 2, None, None, "2020-02-29"),
            (4, 5, 1, 3, None, None, "2020-02-10"), (5, 5, 1, 4, None, None, "2020-02-11"), (6, 5, 0, 1, None, None, "2010-01-01"),
            (7, 7, 1, 1, None, None, "2010-01-01"), (8, 5, 1, 5, None, None, "2020-06-01")]
    files = [(1, 10, "1", "1", day(4)), (2, 20, "1", "01", day(5)), (3, 10, "1", "2", day(1)),  # the last was there before it aired
             (4, 10, "1", "3", day(5)), (5, 20, "1", "3", None), (6, 10, "1", "4", day(6))]  # no date: always there; June: too late
    held = held_episodes_with_ids(library(spark, files, schemas.EPISODEVIEW_STREAM), "dateAdded")
    months = library_backlog(held, catalog(spark, rows), AS_OF).orderBy("month").collect()
    assert [tuple(r) for r in months] == [
        (dt.date(2019, 12, 1), 1, 0, 1), (dt.date(2020, 1, 1), 0, 0, 1), (dt.date(2020, 2, 1), 3, 2, 2),
        (dt.date(2020, 3, 1), 0, 0, 2), (dt.date(2020, 4, 1), 0, 1, 1), (dt.date(2020, 5, 1), 0, 0, 1)]
    assert library_backlog(held, catalog(spark, []), AS_OF).count() == 0


def test_days_are_those_of_utc(spark):
    late = dt.datetime(2020, 3, 31, 23, 30, tzinfo=dt.timezone.utc)
    held = held_episodes_with_ids(library(spark, [(1, 10, "1", "1", late)], schemas.EPISODEVIEW_STREAM), "dateAdded")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        months = library_backlog(held, catalog(spark, [(1, 5, 1, 1, None, None, "2020-01-01")]), AS_OF).where("arrived > 0").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.month for r in months] == [dt.date(2020, 3, 1)]


def test_episodes_get_the_catalogs_numbers(spark, tmp_path):
    rows = [(1, 5, 1, 1, 1, "Pilot", "2019-01-01"), (2, 5, 1, 2, 2, "Twice", "2019-01-01"), (3, 5, 2, 1, 3, "Twice", "2019-01-01"),
            (4, 5, 2, 2, 4, " The End ", "2019-01-01"), (5, 5, 2, 3, 4, " ", "2019-01-01"), (6, 5, None, 9, 9, "No season", "2019-01-01")]
    files = [  # (season text, episode text, title) and (season, number, basis) or None if the number is listed
        ("1", "1", "the end", None), ("1", "04", "THE END", (2, 2, "name")), ("1", "3", "twice ", (2, 1, "absolute")),
        ("1", "4", " ", (None, None, None)), ("1", "9", "no season", (None, None, None)), ("1", "4", "the end", (2, 2, "name")), ("1", "x", "Pilot", None)]
    lib = library(spark, [(i, 10, *f[:3]) for i, f in enumerate(files)] + [(5, 10, "1", "4", "the end"), (99, 30, "1", "4", "the end")], schemas.EPISODE_TITLES)
    path = str(tmp_path / "renumbered")
    write_renumbered_library(lib, catalog(spark, rows), path)
    found = [(r.id_episode, (r.new_season, r.new_episode, r.basis)) for r in read_misnumbered_episodes(spark, path).orderBy("id_episode").collect()]
    assert found == [(i, f[3]) for i, f in enumerate(files) if f[3]][:-1] + [(5, (2, 2, "name"))] * 2
    held = read_renumbered_episodes(spark, path)
    assert held.count() == len(files) + 2
    assert {(r.season, r.episode) for r in held.where("id_episode IN (1, 2, 6)").collect()} == {("2", "2"), ("2", "1"), ("1", "x")}
    # Season 2 looked empty before; now an audit finds two of its three numbers.
    run = audit(held.where("id_episode IN (1, 2)"), catalog(spark, rows), as_of=AS_OF)
    assert [(r.season, r.missing) for r in run.result.collect()] == [("2", [3])]
