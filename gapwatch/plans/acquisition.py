"""From what the audit finds to what can be done: episodes to seek out or watch next, series to assign."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.functions.parsing import air_date, as_date_literal, has_aired
from gapwatch.operators.diagnostics import unmatched_series
from gapwatch.operators.holdings import parse_numbers
from gapwatch.operators.matching import similar_names
from gapwatch.session import checkpoint_dir
from gapwatch.sources.catalog import series_in

EPISODE = ["series_id", "season", "episode_number"]
# A series' episodes are compared with its last position in this many groups, so that a huge series is not one task.
SERIES_PARTS = 16


def aired_episodes(catalog: DataFrame, as_of, language: str = "en") -> DataFrame:
    """Numbered catalog episodes outside the specials that aired before ``as_of``, with ``first_aired`` as a date."""
    rows = catalog.where((F.col("language") == F.lit(language)) & (F.col("season") != 0) & F.col("episode_number").isNotNull())
    rows = rows.withColumn("first_aired", air_date("first_aired", catalog.schema["first_aired"].dataType))
    return rows.where(has_aired(F.col("first_aired"), as_of)).select(
        "series_id", "season", "episode_number", "episode_id", "episode_name", "first_aired")


def episodes_to_acquire(held: DataFrame, catalog: DataFrame, series: DataFrame, as_of, language: str = "en") -> DataFrame:
    """Aired episodes of the held series that no held row has, one row for each number in the catalog.

    Goes by the catalog's own numbers and covers seasons of which nothing is held.
    Held texts that do not parse fill no gap.  Of catalog rows with the same
    number, the one that aired first, then the smallest id, names the episode.
    """
    checkpoint_dir(held.sparkSession)
    # A held series is looked up by id, its episodes by number: both from one pass over the library.
    numbers = (
        parse_numbers(held).where(F.col("series_no").isNotNull())
        .select(F.col("series_no").alias("series_id"), F.col("season_no").alias("season"), F.col("episode_no").alias("episode_number"))
        .distinct().checkpoint()
    )
    key = ["series_id", "season", "episode_number"]
    missing = (
        aired_episodes(catalog, as_of, language)
        .join(numbers.select("series_id").distinct(), "series_id", "left_semi").join(numbers, key, "left_anti")
    )
    chosen = missing.groupBy(*key).agg(F.min(F.struct("first_aired", "episode_id", "episode_name")).alias("e"))
    names = series_in(series, language).select("series_id", "series_name")
    return chosen.join(names, "series_id", "left").select(*key, "series_name", "e.episode_id", "e.episode_name", "e.first_aired")


def held_numbers(held: DataFrame, value: Column, *columns: str) -> DataFrame:
    """One row for each series, season and episode number of the held rows, with the aggregate ``value`` of their ``columns``.

    Written out, so that the library is read once.  Season and number may be NULL, the series is not.
    """
    checkpoint_dir(held.sparkSession)
    rows = parse_numbers(held, *columns).where(F.col("series_no").isNotNull())
    return rows.groupBy(
        F.col("series_no").alias("series_id"), F.col("season_no").alias("season"), F.col("episode_no").alias("episode_number"),
    ).agg(value).checkpoint()


def next_to_watch(held: DataFrame, catalog: DataFrame, series: DataFrame, as_of, language: str = "en") -> DataFrame:
    """The aired episode that follows the one played last in each series, and whether the library holds it.

    ``held`` has ``lastPlayed``.  Seasons count before numbers, specials never.  Of
    numbers played at the same time, the highest is the last.
    """
    numbers = held_numbers(held, F.max("lastPlayed").alias("played"), "lastPlayed").where((F.col("season") != 0) & F.col("episode_number").isNotNull())
    last = numbers.where(F.col("played").isNotNull()).groupBy("series_id").agg(
        F.max(F.struct("played", "season", "episode_number")).alias("last"))
    last = last.select("series_id", F.struct("last.season", "last.episode_number").alias("last"))
    parts = last.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SERIES_PARTS - 1))))
    later = (
        aired_episodes(catalog, as_of, language).withColumn("part", F.pmod("episode_number", F.lit(SERIES_PARTS)))
        .join(parts, ["series_id", "part"]).where(F.struct("season", "episode_number") > F.col("last"))
    )
    found = (
        later.groupBy("series_id", "part").agg(
            F.min(F.struct("season", "episode_number", "first_aired", "episode_id", "episode_name")).alias("next"), F.first("last").alias("last"))
        .groupBy("series_id").agg(F.min("next").alias("next"), F.first("last").alias("last"))
        .select("series_id", "last", "next.*")
    )
    names = series_in(series, language).select("series_id", "series_name")
    return (
        found.join(numbers.select(*EPISODE, F.lit(True).alias("held")), EPISODE, "left").join(names, "series_id", "left")
        .select("series_id", "series_name", F.col("last.season").alias("last_season"), F.col("last.episode_number").alias("last_episode"),
                F.col("season").alias("next_season"), F.col("episode_number").alias("next_episode"), "episode_name", "first_aired",
                F.coalesce("held", F.lit(False)).alias("held"))
    )


def library_backlog(held: DataFrame, catalog: DataFrame, as_of, language: str = "en") -> DataFrame:
    """Per calendar month: episodes of the held series that aired, that reached the library, and that it lacked at the end.

    ``held`` has ``dateAdded``; a row without it was always there.  An episode arrives
    with its first file, but not before it airs.  Days are those of UTC.
    """
    added = F.date_from_unix_date(F.floor(F.unix_seconds("dateAdded") / 86400).cast("int"))
    numbers = held_numbers(held, F.min(F.coalesce(added, F.lit("0001-01-01").cast("date"))).alias("added"), "dateAdded")
    aired = (
        aired_episodes(catalog, as_of, language).join(numbers.select("series_id").distinct(), "series_id", "left_semi")
        .groupBy(*EPISODE).agg(F.min("first_aired").alias("aired"))
    )
    arrived = F.when(F.col("added") < as_date_literal(as_of), F.greatest("added", "aired"))
    events = aired.join(numbers, EPISODE, "left").select(F.explode(F.array(
        F.struct(F.col("aired").alias("day"), F.lit(1).alias("aired"), F.lit(0).alias("arrived")),
        F.struct(arrived.alias("day"), F.lit(0).alias("aired"), F.lit(1).alias("arrived")))).alias("e")).where("e.day IS NOT NULL")
    months = events.groupBy(F.trunc("e.day", "month").alias("first")).agg(F.sum("e.aired").alias("aired"), F.sum("e.arrived").alias("arrived"))
    # From here on there is one row for each month with events, so a window over all of them is small.
    order = Window.orderBy("first")
    after_last = F.add_months(F.trunc(F.date_sub(as_date_literal(as_of), 1), "month"), 1)
    filled = months.select(
        "*", F.sum(F.col("aired") - F.col("arrived")).over(order).alias("lacking"), F.coalesce(F.lead("first").over(order), after_last).alias("next"),
    ).withColumn("month", F.explode(F.sequence("first", F.add_months("next", -1), F.expr("INTERVAL 1 MONTH"))))

    def in_first(count: str) -> Column:
        return F.when(F.col("month") == F.col("first"), F.col(count)).otherwise(F.lit(0)).cast("bigint").alias(count)

    return filled.select("month", in_first("aired"), in_first("arrived"), "lacking")


def suggest_series(tvshow: DataFrame, held: DataFrame, catalog: DataFrame, series: DataFrame, language: str = "en") -> DataFrame:
    """Catalog series with a similar name for each show that has no usable series id.

    ``matched_episodes`` counts the show's held numbers that the catalog lists for
    the series.  ``rank`` orders a show's series by similarity, then by matches.
    """
    own = catalog.where(F.col("language") == F.lit(language))
    known = series_in(series, language).join(own.select("series_id").distinct(), "series_id", "left_semi").select("series_id", "series_name")
    shows = unmatched_series(tvshow, catalog, language).select("id_show", "title")
    checkpoint_dir(tvshow.sparkSession)
    found = similar_names(shows, known, "title", "series_name").checkpoint()
    held_numbers = (
        parse_numbers(held, "id_show").where(F.col("season_no").isNotNull() & F.col("episode_no").isNotNull())
        .join(found.select("id_show").distinct(), "id_show", "left_semi")
        .select("id_show", F.col("season_no").alias("season"), F.col("episode_no").alias("episode_number")).distinct()
    )
    listed = own.join(found.select("series_id").distinct(), "series_id", "left_semi").select("series_id", "season", "episode_number").distinct()
    matches = (
        found.select("id_show", "series_id").join(held_numbers, "id_show").join(listed, ["series_id", "season", "episode_number"])
        .groupBy("id_show", "series_id").agg(F.count(F.lit(1)).alias("matches"))
    )
    rows = found.join(matches, ["id_show", "series_id"], "left").withColumn("matched_episodes", F.coalesce("matches", F.lit(0)).cast("bigint"))
    order = Window.partitionBy("id_show").orderBy(F.col("similarity").desc(), F.col("matched_episodes").desc(), "series_id")
    return rows.select("id_show", "series_id", "title", "series_name", "similarity", "matched_episodes", F.row_number().over(order).alias("rank"))
