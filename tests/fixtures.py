"""A small made-up library and catalog covering the audit's edge cases.

All shows, titles and numbers are invented for the tests.  The audit date
is 2020-06-01; catalog rows are dated before it, on it, after it or not
at all.
"""

from __future__ import annotations

import datetime as dt

AS_OF = dt.date(2020, 6, 1)
PAST, TODAY, FUTURE = "2019-01-01", "2020-06-01", "2021-01-01"

# (idShow, title, series id, idSeason, season text, held episode texts)
LIBRARY = [
    (1, "Alpha", "101", 10, "0", ["1"]),
    (1, "Alpha", "101", 11, "1", ["1", "2", "4"]),
    (1, "Alpha", "101", 12, "2", ["1", "2"]),
    (1, "Alpha", "101", 13, "3", []),
    (2, "Bravo", "102", 21, "1", ["1", "1", "2"]),
    (3, "Charlie", "103", 31, "1", ["1"]),
    (4, "Delta", "104", 41, "1", ["1", "9"]),
    (5, "Echo", "105", 51, "1", ["1"]),
    (6, "Echo", "106", 61, "1", ["2"]),
    (7, "Foxtrot", "107", 71, "1", ["1"]),
    (8, "Foxtrot HD", "107", 81, "1", ["2"]),
    (9, 'Golf, "The" Show', "109", 91, "1", ["1", "3", "4", "5", "6", "7", "8", "9", "11"]),
    (10, "Hotel", "110", 101, "1", ["1"]),
    (11, "India", "111", 111, "1", ["1"]),
    (11, "India", "111", 112, "01", ["2"]),
]
ORPHAN = (999, "1", "3")

# (series_id, language, season, past, today, future, undated) row counts
CATALOG = [
    (101, "en", 0, 4, 0, 0, 0),
    (101, "en", 1, 5, 0, 0, 0),
    (101, "de", 1, 5, 0, 0, 0),
    (101, "en", 2, 2, 0, 0, 0),
    (101, "en", 3, 6, 0, 0, 0),
    (102, "en", 1, 3, 0, 0, 0),
    (103, "en", 1, 2, 1, 1, 1),
    (104, "en", 1, 3, 0, 0, 0),
    (105, "en", 1, 3, 0, 0, 0),
    (106, "en", 1, 4, 0, 0, 0),
    (107, "en", 1, 2, 0, 0, 0),
    (109, "en", 1, 11, 0, 0, 0),
    (110, "en", 1, 0, 0, 2, 0),
    (111, "en", 1, 2, 0, 0, 0),
]

EXPECTED_CSV = (
    "Title,Season (Local/Available),Missing\r\n"
    'Alpha,1 (3/5),"[3, 5]"\r\n'
    "Charlie,1 (1/2),[2]\r\n"
    'Delta,1 (2/3),"[2, 3]"\r\n'
    'Echo,1 (2/3),"[2, 3]"\r\n'
    "Foxtrot,1 (1/2),[]\r\n"
    "Foxtrot HD,1 (1/2),[]\r\n"
    '"Golf, ""The"" Show",1 (9/11),"[2, 10]"\r\n'
    "India,01 (1/2),[1]\r\n"
    "India,1 (1/2),[2]\r\n"
)


def library_rows(library=LIBRARY, orphan=ORPHAN):
    shows = sorted({(s, t, sid) for s, t, sid, *_ in library})
    seasons = [(season_id, show) for show, _, _, season_id, _, _ in library]
    episodes = []
    next_id = 1
    for _, _, _, season_id, season, held in library:
        for number in held:
            episodes.append((next_id, season_id, season, number))
            next_id += 1
    if orphan is not None:
        episodes.append((next_id, *orphan))
    return shows, seasons, episodes


def catalog_rows(catalog=CATALOG):
    rows = []
    episode_id = 1
    for series, lang, season, past, today, future, undated in catalog:
        for date, n in ((PAST, past), (TODAY, today), (FUTURE, future), (None, undated)):
            for _ in range(n):
                rows.append((episode_id, series, lang, season, episode_id, None, None, date, dt.datetime(2020, 1, 1)))
                episode_id += 1
    return rows


def frames(spark, library=LIBRARY, orphan=ORPHAN, catalog=CATALOG):
    """(Library, catalog DataFrame) of the fixture."""
    from gapwatch import schemas
    from gapwatch.sources.library import Library

    shows, seasons, episodes = library_rows(library, orphan)
    lib = Library(
        tvshow=spark.createDataFrame(shows, schemas.TVSHOW),
        seasons=spark.createDataFrame([(a, b, None) for a, b in seasons], schemas.SEASONS),
        episodeview=spark.createDataFrame(episodes, schemas.EPISODEVIEW),
    )
    cat = spark.createDataFrame(catalog_rows(catalog), schemas.CATALOG_EPISODES)
    return lib, cat
