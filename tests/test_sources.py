"""Library readers round-trip exactly: JDBC (embedded Derby) and a SQLite file."""

import sqlite3

import pytest

from compare import spark_rows
from fixtures import frames, library_rows
from gapwatch.operators.holdings import held_episodes
from gapwatch.sources.library import Library, read_jdbc_library
from gapwatch.sources.sqlite import read_sqlite_library

# Made-up library rows with dirty values: blanks, NULLs, padding, repeats.
ODD_LIBRARY = [
    (1, " Alpha ", "101", 10, "1", ["1", "01", " 2", None]),
    (2, "alpha", " 7", 20, "S1", ["1", "1"]),
    (3, None, None, 30, None, ["4-4", ""]),
    (4, "Ünïcode", "tt12", 40, "02", ["3"]),
]


def _expected(spark):
    lib, _ = frames(spark, library=ODD_LIBRARY, orphan=(999, "1", "5"))
    return spark_rows(held_episodes(lib)), lib


def test_sqlite_round_trip(spark, tmp_path):
    want, _ = _expected(spark)
    shows, seasons, episodes = library_rows(ODD_LIBRARY, (999, "1", "5"))
    episodes = episodes + [(77, None, "1", "1")]  # NULL key: never joined, still read
    path = str(tmp_path / "library.db")
    con = sqlite3.connect(path)
    con.execute('CREATE TABLE tvshow ("idShow" INTEGER, "c00" TEXT, "c12" TEXT, "extra" TEXT)')
    con.execute('CREATE TABLE seasons ("idSeason" INTEGER, "idShow" INTEGER, "season" INTEGER)')
    con.execute('CREATE TABLE episodeview ("idEpisode" INTEGER, "idSeason" INTEGER, "c12" TEXT, "c13" TEXT)')
    con.executemany("INSERT INTO tvshow VALUES (?, ?, ?, 'ignored')", shows)
    con.executemany("INSERT INTO seasons VALUES (?, ?, NULL)", seasons)
    con.executemany("INSERT INTO episodeview VALUES (?, ?, ?, ?)", episodes)
    con.commit()
    con.close()
    lib = read_sqlite_library(spark, path, num_partitions=3)
    assert lib.episodeview.count() == len(episodes)
    assert spark_rows(held_episodes(lib)) == want


def test_sqlite_missing_file_fails(spark, tmp_path):
    lib = read_sqlite_library(spark, str(tmp_path / "absent.db"))
    with pytest.raises(Exception):
        lib.tvshow.collect()


def test_jdbc_round_trip(spark):
    want, lib = _expected(spark)
    url = "jdbc:derby:memory:gapwatch_test;create=true"
    props = {"user": "librarian", "password": "made-up-test-password",
             "driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    for name, df in (("tvshow", lib.tvshow), ("seasons", lib.seasons), ("episodeview", lib.episodeview)):
        df.write.mode("overwrite").jdbc(url, name, properties=props)
    got = read_jdbc_library(spark, url, "librarian", "made-up-test-password",
                            driver="org.apache.derby.jdbc.EmbeddedDriver", num_partitions=3)
    assert spark_rows(held_episodes(Library(got.tvshow, got.seasons, got.episodeview))) == want
    assert "made-up-test-password" not in got.episodeview._jdf.queryExecution().toString()


def test_jdbc_missing_relation_fails(spark):
    url = "jdbc:derby:memory:gapwatch_empty;create=true"
    with pytest.raises(Exception):
        read_jdbc_library(spark, url, driver="org.apache.derby.jdbc.EmbeddedDriver")
