"""Recover unreadable season and episode numbers of held episodes.

A number text that parses always counts.  Otherwise the season comes from the
library's season row and the episode from a mark such as ``S01E07`` in the file
name.  What stays unreadable is set aside, so that one bad file does not stop an
audit of everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.functions.parsing import parse_int
from gapwatch.operators.holdings import held_episodes_with_ids
from gapwatch.sources.library import Library

# The episode number in a mark like S01E07, with no ASCII letter or digit next to the mark.
EPISODE_MARK = r"(?i)(?<![a-z0-9])s[0-9]+e([0-9]+)(?![a-z0-9])"

WRITTEN = (
    "id_episode BIGINT, title STRING, series_id STRING, season_no INT, episode_no INT, state STRING, "
    "season STRING, episode STRING, id_show BIGINT, id_season BIGINT, quarantined BOOLEAN"
)


def repaired_episodes(library: Library) -> DataFrame:
    """Held episode rows with ``season_no``, ``episode_no`` and whether they were kept, repaired or quarantined.

    ``library.episodeview`` must have ``strFileName``.  The stored texts stay in
    ``season`` and ``episode``; a number in a file name that exceeds INT is NULL.
    """
    seasons = library.seasons.select(F.col("idSeason").alias("id_season"), F.col("season").alias("_row_season"))
    held = held_episodes_with_ids(library, "strFileName").join(seasons, "id_season")
    stated_season, stated_episode = parse_int("season"), parse_int("episode")
    marked = F.regexp_extract("strFileName", EPISODE_MARK, 1).try_cast("int")
    season_no, episode_no = F.coalesce(stated_season, "_row_season"), F.coalesce(stated_episode, marked)
    state = (
        F.when(stated_season.isNotNull() & stated_episode.isNotNull(), "kept")
        .when(season_no.isNull() | episode_no.isNull(), "quarantined").otherwise("repaired")
    )
    return held.select("id_episode", "title", "series_id", season_no.alias("season_no"), episode_no.alias("episode_no"),
                       state.alias("state"), "season", "episode", "id_show", "id_season")


def write_repaired_library(rows: DataFrame, path: str) -> None:
    """Write the rows of :func:`repaired_episodes` to ``path``, usable and quarantined ones apart, in one pass."""
    rows.withColumn("quarantined", F.col("state") == "quarantined").write.partitionBy("quarantined").parquet(path)


def read_all_episodes(spark: SparkSession, path: str) -> DataFrame:
    """All rows that were written to ``path``, with ``quarantined``."""
    return spark.read.schema(WRITTEN).parquet(path)


def read_repaired_episodes(spark: SparkSession, path: str) -> DataFrame:
    """The usable rows that were written to ``path``, as held episode rows for an audit.

    A text that parses is left as it is stored, so groups keep their names; a
    repaired one becomes the plain number.
    """
    def text(stored: str, number: str):
        return F.when(parse_int(stored).isNotNull(), F.col(stored)).otherwise(F.col(number).cast("string")).alias(stored)

    return read_all_episodes(spark, path).where("NOT quarantined").select("title", "series_id", text("season", "season_no"), text("episode", "episode_no"),
                                            "id_show", "id_season", "id_episode")


def read_quarantined_episodes(spark: SparkSession, path: str) -> DataFrame:
    """The rows that were set aside, with their stored texts."""
    return read_all_episodes(spark, path).where("quarantined").drop("state", "quarantined")
