"""Give held episodes that are numbered unlike the catalog the catalog's numbers.

Files are often numbered straight through all seasons, or after another order than
the catalog's.  Such an episode is found again by its title, else by its absolute
number.  Episodes whose number the catalog lists are never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.operators.holdings import HELD_COLUMNS, held_episodes_with_ids, parse_numbers
from gapwatch.sources.library import Library

WRITTEN = (
    "title STRING, series_id STRING, season STRING, episode STRING, id_show BIGINT, id_season BIGINT, id_episode BIGINT, "
    "series_no BIGINT, season_no INT, episode_no INT, new_season INT, new_episode INT, basis STRING, misnumbered BOOLEAN"
)
_NUMBERS = ["series_no", "season_no", "episode_no"]


def _name(column: str) -> Column:
    """A name as it is compared; empty when there is none."""
    return F.coalesce(F.lower(F.trim(column)), F.lit(""))


def catalog_numbers(numbers: DataFrame, catalog: DataFrame, language: str = "en") -> DataFrame:
    """The ``numbers`` that the catalog does not list for a series it knows, with its own season and number for them.

    ``numbers`` has series_no, season_no, episode_no and name.  A basis counts only if
    all catalog rows it matches share one season and number.
    """
    own = catalog.where((F.col("language") == F.lit(language)) & F.col("season").isNotNull() & F.col("episode_number").isNotNull()).select(
        F.col("series_id").alias("series_no"), F.col("season").alias("season_no"), F.col("episode_number").alias("episode_no"),
        _name("episode_name").alias("name"), "absolute_number")
    unlisted = numbers.join(own.select(*_NUMBERS), _NUMBERS, "left_anti").join(own.select("series_no").distinct(), "series_no", "left_semi")
    place = F.struct("season_no", "episode_no")

    def places(rows: DataFrame, key: str, basis: str) -> DataFrame:
        found = rows.groupBy("series_no", key).agg(F.min(place).alias(basis), F.max(place).alias("_other"))
        return found.where(F.col(basis) == F.col("_other")).drop("_other")

    by_name = places(own.where(F.col("name") != ""), "name", "by_name")
    by_absolute = places(own.where(F.col("absolute_number").isNotNull()), "absolute_number", "by_absolute")
    found = unlisted.join(by_name, ["series_no", "name"], "left").join(
        by_absolute.withColumnRenamed("absolute_number", "episode_no"), ["series_no", "episode_no"], "left")
    new = F.coalesce("by_name", "by_absolute")
    return found.select(
        *_NUMBERS, "name", new["season_no"].alias("new_season"), new["episode_no"].alias("new_episode"),
        F.when(F.col("by_name").isNotNull(), "name").when(F.col("by_absolute").isNotNull(), "absolute").alias("basis"))


def renumbered_episodes(library: Library, catalog: DataFrame, language: str = "en") -> DataFrame:
    """All held episode rows, with the catalog's season and number where theirs are not in it.

    ``library.episodeview`` must have the episode title ``c00``.  Numbers are looked up
    once for each distinct one, then joined to the rows, which need no shuffle while
    few numbers differ from the catalog's.
    """
    rows = parse_numbers(held_episodes_with_ids(library, "c00"), "id_show", "id_season", "id_episode", _name("c00").alias("name"))
    numbers = rows.select(*_NUMBERS, "name").dropna().distinct()
    moved = catalog_numbers(numbers, catalog, language).withColumn("misnumbered", F.lit(True))
    return rows.join(moved, [*_NUMBERS, "name"], "left").select(
        *HELD_COLUMNS, "id_episode", *_NUMBERS, "new_season", "new_episode", "basis", F.coalesce("misnumbered", F.lit(False)).alias("misnumbered"))


def write_renumbered_library(library: Library, catalog: DataFrame, path: str, language: str = "en") -> None:
    """Write the rows of :func:`renumbered_episodes` to ``path``."""
    renumbered_episodes(library, catalog, language).write.parquet(path)


def read_renumbered_episodes(spark: SparkSession, path: str) -> DataFrame:
    """The rows written to ``path`` as held episode rows for an audit; a new number replaces the stored text."""
    def text(stored: str, new: str) -> Column:
        return F.coalesce(F.col(new).cast("string"), F.col(stored)).alias(stored)

    return spark.read.schema(WRITTEN).parquet(path).select(
        "title", "series_id", text("season", "new_season"), text("episode", "new_episode"), "id_show", "id_season", "id_episode")


def read_misnumbered_episodes(spark: SparkSession, path: str) -> DataFrame:
    """The rows written to ``path`` whose stored number is not in the catalog, with the new one if it was found."""
    return spark.read.schema(WRITTEN).parquet(path).where("misnumbered").select(
        "id_episode", *_NUMBERS, "new_season", "new_episode", "basis")
