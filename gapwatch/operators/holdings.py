"""Operators on the library side: held episode rows and their groups.

The audit groups held rows two ways: by (title, season text) for counting and
by (series id text, season text) for the episode numbers it finds.  Both are
plain aggregations; Spark combines them map-side before the shuffle, so a hot
show with a large share of the rows costs one partial aggregate per task
rather than one huge task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.parsing import parse_int, parse_long
from gapwatch.sources.library import Library

HELD_COLUMNS = ["title", "series_id", "season", "episode", "id_show", "id_season"]


def project_library(tvshow: DataFrame) -> DataFrame:
    """Name the opaque show columns: id_show, title, series_id (values unchanged)."""
    return tvshow.select(
        F.col("idShow").alias("id_show"), F.col("c00").alias("title"), F.col("c12").alias("series_id"),
    )


def season_shows(library: Library) -> DataFrame:
    """Library seasons with their shows: id_season, id_show, title, series_id."""
    seasons = library.seasons.select(F.col("idSeason").alias("id_season"), F.col("idShow").alias("id_show"))
    return seasons.join(project_library(library.tvshow), "id_show")


def held_episodes(library: Library) -> DataFrame:
    """Held episode rows: episodeview -> seasons -> tvshow, inner joins.

    The show is reached through ``seasons.idShow``; repeated episode rows stay
    repeated and rows that reach no show are dropped.  Seasons and shows, both
    small, are joined first, so the episode rows meet one join, on the season.
    """
    return held_episodes_with_ids(library).select(*HELD_COLUMNS)


def held_episodes_with_ids(library: Library, *columns: str) -> DataFrame:
    """Held episode rows with the episode id (``id_episode``) and further ``columns`` of the episode view kept."""
    ep = library.episodeview.select(
        F.col("idEpisode").alias("id_episode"), F.col("idSeason").alias("id_season"),
        F.col("c12").alias("season"), F.col("c13").alias("episode"), *columns,
    )
    return ep.join(season_shows(library), "id_season").select(*HELD_COLUMNS, "id_episode", *columns)


def parse_numbers(held: DataFrame, *columns: str) -> DataFrame:
    """Add series_no (BIGINT), season_no and episode_no (INT), NULL when unparsable; further ``columns`` are kept."""
    return held.select(
        *columns,
        "title", "series_id", "season", "episode",
        parse_long("series_id").alias("series_no"),
        parse_int("season").alias("season_no"),
        parse_int("episode").alias("episode_no"),
    )


def local_counts(held: DataFrame) -> DataFrame:
    """Held rows per (title, season text), repeats included; NULL is one value."""
    return held.groupBy("title", "season").agg(F.count(F.lit(1)).alias("local_episodes"))


def series_for_group(held: DataFrame) -> DataFrame:
    """The smallest non-NULL series id text of each group, and how many distinct ids it has."""
    return held.groupBy("title", "season").agg(
        F.min("series_id").alias("series_id"),
        F.count_distinct("series_id").alias("series_count"),
    )


def drop_specials(groups: DataFrame) -> DataFrame:
    """Remove groups whose season text parses to 0; unparsable seasons stay."""
    return groups.where(~parse_int("season").eqNullSafe(F.lit(0)))


def group_aggregates(held: DataFrame) -> DataFrame:
    """Per (title, season): held row count and chosen series id, in one aggregation."""
    return held.groupBy("title", "season").agg(
        F.count(F.lit(1)).alias("local_episodes"),
        F.min("series_id").alias("series_id"),
    )


def held_aggregate(held: DataFrame) -> DataFrame:
    """Held copies per (title, season text, series id text, parsed episode number).

    The finest grain the audit needs: both :func:`groups_from_aggregate` and
    :func:`pairs_from_aggregate` roll it up further, so the library is
    scanned and joined once for both.
    """
    return held.groupBy("title", "season", "series_id", parse_int("episode").alias("episode_no")).agg(
        F.count(F.lit(1)).alias("copies")
    )


def groups_from_aggregate(fine: DataFrame) -> DataFrame:
    return fine.groupBy("title", "season").agg(
        F.sum("copies").cast("bigint").alias("local_episodes"), F.min("series_id").alias("series_id"),
    )


def pairs_from_aggregate(fine: DataFrame) -> DataFrame:
    return fine.groupBy("series_id", "season", "episode_no").agg(F.sum("copies").cast("bigint").alias("copies"))


def pair_numbers(held: DataFrame) -> DataFrame:
    """Per (series id text, season text, parsed episode number): held copies.

    Rows whose episode text does not parse land in the pair's NULL number,
    whose ``copies`` is the pair's count of unreadable numbers.  This is the
    compact form of everything the audit needs from the found episodes: its
    size is bounded by the distinct numbers held, not by the rows.
    """
    return (
        held.where(F.col("series_id").isNotNull() & F.col("season").isNotNull())
        .groupBy("series_id", "season", parse_int("episode").alias("episode_no"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def found_episodes(pairs: DataFrame) -> DataFrame:
    """Held numbers per (series id, season) pair, ascending with repeats, plus unreadable count.

    Built from :func:`pair_numbers`, so each pair collects one entry per
    distinct number and expands repeats only in the final array.
    """
    return pairs.groupBy("series_id", "season").agg(
        F.array_sort(F.collect_list(
            F.when(F.col("episode_no").isNotNull(), F.struct("episode_no", "copies"))
        )).alias("_nums"),
        F.coalesce(F.sum(F.when(F.col("episode_no").isNull(), F.col("copies"))), F.lit(0)).cast("bigint")
        .alias("bad_numbers"),
    ).select(
        "series_id", "season",
        F.flatten(F.transform("_nums", lambda s: F.array_repeat(s["episode_no"], s["copies"].cast("int"))))
        .alias("episodes"),
        "bad_numbers",
    )


def season_episodes(held: DataFrame, series_id: str, season: str) -> DataFrame:
    """Held rows of one series id text and one season text, across all titles."""
    return held.where((F.col("series_id") == F.lit(series_id)) & (F.col("season") == F.lit(season)))


def order_episodes(held: DataFrame, series_id: str, season: str) -> DataFrame:
    """One series and season's held rows ordered by title, season and episode text.

    ``position`` is the 1-based place in that order (binary text order, NULL
    first), numbered per range partition so that even a very large season is
    never funnelled through one task.
    """
    from gapwatch.operators.ranking import with_position

    rows = season_episodes(held, series_id, season).select("title", "season", "episode")
    order = [F.col("title").asc_nulls_first(), F.col("season").asc_nulls_first(),
             F.col("episode").asc_nulls_first()]
    return with_position(rows, order).select("position", "title", "season", "episode")
