"""Operators on the catalog snapshot: aired counts and catalog diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.parsing import air_date, as_date_literal, has_aired as aired_expr


def _air_date(catalog: DataFrame):
    return air_date("first_aired", catalog.schema["first_aired"].dataType)


def has_aired(catalog: DataFrame, as_of) -> DataFrame:
    """Per catalog episode: did it air strictly before ``as_of``?"""
    return catalog.select("episode_id", aired_expr(_air_date(catalog), as_of).alias("aired"))


def aired_counts(catalog: DataFrame, as_of, language: str | None = "en") -> DataFrame:
    """Catalog rows and aired rows per (series_id, season) in one language.

    Counting with ``count_if`` rather than filtering first keeps seasons where
    nothing has aired yet.  With ``language=None`` every language is counted
    and ``language`` becomes a key column.
    """
    rows = catalog.where(F.col("season").isNotNull())
    keys = ["series_id", "season"]
    if language is not None:
        rows = rows.where(F.col("language") == F.lit(language))
    else:
        keys = ["language"] + keys
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("catalog_rows"),
        F.count_if(aired_expr(_air_date(catalog), as_of)).alias("aired_episodes"),
    )


def aired_counts_at(catalog: DataFrame, dates: list, language: str = "en") -> DataFrame:
    """Aired counts per (series_id, season) at several audit dates in one pass.

    Returns ``aired`` as ARRAY<BIGINT>, one count per date in the order given,
    and ``catalog_rows``.  One aggregation with one ``count_if`` per date
    replaces one scan per date.
    """
    # The date is parsed once per row, then compared with every audit date.
    rows = catalog.where(F.col("season").isNotNull() & (F.col("language") == F.lit(language))).select(
        "series_id", "season", _air_date(catalog).alias("_d"),
    )
    return rows.groupBy("series_id", "season").agg(
        F.count(F.lit(1)).alias("catalog_rows"),
        F.array(*[F.count_if(aired_expr(F.col("_d"), x)) for x in dates]).alias("aired"),
    )


def catalog_date_quality(catalog: DataFrame) -> DataFrame:
    """Per (series_id, language): rows with a usable, an empty and an invalid air date."""
    fa = F.col("first_aired")
    dated = _air_date(catalog).isNotNull()
    empty = fa.isNull() | (fa == F.lit(""))
    return catalog.groupBy("series_id", "language").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count_if(dated).alias("dated"),
        F.count_if(empty).alias("empty"),
        F.count_if(~dated & ~empty).alias("invalid"),
    )


def catalog_grain_check(catalog: DataFrame) -> DataFrame:
    """Catalog episodes listed more than once for one series, language, season and number."""
    keys = ["series_id", "language", "season", "episode_number"]
    return (
        catalog.where(F.col("season").isNotNull() & F.col("episode_number").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("episode_id")).alias("episode_ids"))
        .where(F.col("copies") >= 2)
    )


def catalog_season_summary(catalog: DataFrame, as_of) -> DataFrame:
    """Per (series_id, language, season): rows, aired rows, air-date span and top episode number."""
    d = F.col("_d")
    return (
        catalog.where(F.col("season").isNotNull())
        .select("series_id", "language", "season", "episode_number", _air_date(catalog).alias("_d"))
        .groupBy("series_id", "language", "season")
        .agg(
            F.count(F.lit(1)).alias("episodes"),
            F.count_if(aired_expr(d, as_of)).alias("aired"),
            F.min(d).alias("first_air"),
            F.max(d).alias("last_air"),
            F.max("episode_number").alias("max_episode_number"),
        )
    )


def catalog_language_coverage(catalog: DataFrame) -> DataFrame:
    """Per series: its languages, its English rows and the row count of its fullest language."""
    per_language = catalog.groupBy("series_id", "language").agg(F.count(F.lit(1)).alias("rows"))
    return per_language.groupBy("series_id").agg(
        F.sort_array(F.collect_list("language")).alias("languages"),
        F.coalesce(F.sum(F.when(F.col("language") == F.lit("en"), F.col("rows"))), F.lit(0))
        .cast("bigint").alias("en_rows"),
        F.max("rows").alias("max_rows"),
    )


def catalog_heavy_series(catalog: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Series holding at least ``report_share`` of all catalog rows, with their counts.

    Counts are exact: a per-series count is one cheap map-side-combined
    aggregation.  The total arrives as a scalar subquery, so no table is
    joined to a one-row table.
    """
    total = catalog.select(F.count(F.lit(1))).scalar()
    counts = catalog.groupBy("series_id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= F.lit(report_share) * total).select(
        "series_id",
        F.col("rows").cast("double").alias("rows_estimate"),
        (F.col("rows") / total).cast("double").alias("share"),
    )


def upcoming_counts(catalog: DataFrame, as_of, language: str = "en") -> DataFrame:
    """:func:`aired_counts` with the dated rows on or after ``as_of`` and the earliest such date."""
    d = _air_date(catalog)
    upcoming = d >= as_date_literal(as_of)
    return (
        catalog.where((F.col("language") == F.lit(language)) & F.col("season").isNotNull())
        .groupBy("series_id", "season")
        .agg(F.count(F.lit(1)).alias("catalog_rows"), F.count_if(aired_expr(d, as_of)).alias("aired_episodes"),
             F.count_if(upcoming).alias("upcoming"), F.min(F.when(upcoming, d)).alias("next_air_date"))
    )
