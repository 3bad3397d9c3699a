"""Readers of the episode catalog snapshot and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch import schemas
from gapwatch.functions.parsing import air_date


def read_catalog_episodes(spark: SparkSession, path: str) -> DataFrame:
    """The catalog episode snapshot with its declared schema."""
    return spark.read.schema(schemas.CATALOG_EPISODES).parquet(path)


def read_catalog_series(spark: SparkSession, path: str) -> DataFrame:
    """The catalog's series with their declared schema."""
    return spark.read.schema(schemas.CATALOG_SERIES).parquet(path)


def series_in(series: DataFrame, language: str = "en") -> DataFrame:
    """One row for each series in ``language``; of copies, the one updated last counts."""
    values = [c for c in series.columns if c not in ("series_id", "language")]
    own = series.where(F.col("language") == F.lit(language))
    return own.groupBy("series_id").agg(F.max(F.struct("last_updated", *[c for c in values if c != "last_updated"])).alias("s")).select(
        "series_id", *[f"s.{c}" for c in values])


def read_catalog_changes(spark: SparkSession, path: str) -> DataFrame:
    """The catalog change feed with its declared schema."""
    return spark.read.schema(schemas.CATALOG_CHANGES).parquet(path)


def load_catalog_snapshot(episodes: DataFrame, language: str = "en") -> DataFrame:
    """One language of the snapshot with typed air dates.

    The language filter is a plain comparison, so it reaches the Parquet scan
    as a pushed filter (and prunes partitions of a language-partitioned table).
    """
    return episodes.where(F.col("language") == F.lit(language)).select(
        "episode_id", "series_id", "season", "episode_number",
        air_date("first_aired", episodes.schema["first_aired"].dataType).alias("first_aired_date"),
    )
