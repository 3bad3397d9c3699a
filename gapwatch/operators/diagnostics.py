"""Library diagnostics: the rows and values that bend or stop the audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.parsing import parse_int, parse_long
from gapwatch.sources.library import Library


def orphan_episodes(library: Library) -> DataFrame:
    """Episode rows that reach no season or no show, with the reason.

    Two left joins against tables whose keys are unique, so no row is
    multiplied; ``episodeview.idShow`` is not consulted.
    """
    ep = library.episodeview.select(F.col("idEpisode").alias("id_episode"), F.col("idSeason").alias("id_season"))
    seasons = library.seasons.select(F.col("idSeason").alias("_s_season"), F.col("idShow").alias("_s_show"))
    shows = library.tvshow.select(F.col("idShow").alias("_t_show"))
    joined = (
        ep.join(seasons, F.col("id_season") == F.col("_s_season"), "left")
        .join(shows, F.col("_s_show") == F.col("_t_show"), "left")
    )
    return joined.where(F.col("_t_show").isNull()).select(
        "id_episode", "id_season",
        F.when(F.col("_s_season").isNull(), F.lit("no_season")).otherwise(F.lit("no_show")).alias("reason"),
    )


def empty_library_seasons(library: Library) -> DataFrame:
    """Seasons numbered above 0 of existing shows that hold no episode row at all."""
    seasons = library.seasons.where(F.col("season") > 0).select(
        F.col("idSeason").alias("id_season"), F.col("idShow").alias("id_show"), "season",
    )
    shows = library.tvshow.select(F.col("idShow").alias("id_show"), F.col("c00").alias("title"))
    episodes = library.episodeview.select(F.col("idSeason").alias("id_season"))
    return (
        seasons.join(shows, "id_show", "inner")
        .join(episodes, "id_season", "left_anti")
        .select("id_season", "id_show", "title", "season")
    )


def season_mismatch(library: Library, held: DataFrame) -> DataFrame:
    """Library seasons whose episode rows state another season number than the season row."""
    seasons = library.seasons.select(F.col("idSeason").alias("id_season"), F.col("season").alias("library_season"))
    rows = held.select("id_season", "title", parse_int("season").alias("season_no")).join(seasons, "id_season")
    mismatched = ~F.col("season_no").eqNullSafe(F.col("library_season")) | F.col("season_no").isNull()
    return (
        rows.groupBy("id_season")
        .agg(
            F.first("title").alias("title"),
            F.first("library_season").alias("library_season"),
            F.count_if(mismatched).alias("mismatched_rows"),
            F.count(F.lit(1)).alias("held_rows"),
        )
        .where(F.col("mismatched_rows") > 0)
    )


def duplicate_holdings(parsed: DataFrame) -> DataFrame:
    """(title, season, number) held more than once; '07' and '7' are the same number."""
    return (
        parsed.where(F.col("episode_no").isNotNull())
        .groupBy("title", "season", "episode_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def unparsable_library_values(parsed: DataFrame) -> DataFrame:
    """Count held rows per (column, raw text) whose text is NULL or not a number.

    One generator emits only the bad values of each row, so the joined rows
    are read once for all three columns.
    """
    cells = F.array(
        F.struct(F.lit("season").alias("column_name"), F.col("season").alias("raw_value"),
                 F.col("season_no").isNull().alias("bad")),
        F.struct(F.lit("episode").alias("column_name"), F.col("episode").alias("raw_value"),
                 F.col("episode_no").isNull().alias("bad")),
        F.struct(F.lit("series_id").alias("column_name"), F.col("series_id").alias("raw_value"),
                 F.col("series_no").isNull().alias("bad")),
    )
    bad = parsed.select(F.inline(F.filter(cells, lambda c: c["bad"]))).select("column_name", "raw_value")
    return bad.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("occurrences"))


def season_text_variants(parsed: DataFrame) -> DataFrame:
    """(title, season number) written with two or more season texts."""
    return (
        parsed.where(F.col("season_no").isNotNull())
        .groupBy("title", "season_no")
        .agg(F.sort_array(F.collect_set("season")).alias("season_texts"), F.count(F.lit(1)).alias("held_rows"))
        .where(F.size("season_texts") >= 2)
    )


def title_collisions(tvshow: DataFrame) -> DataFrame:
    """Titles carried by shows with two or more distinct series id texts."""
    return (
        tvshow.where(F.col("c00").isNotNull())
        .groupBy(F.col("c00").alias("title"))
        .agg(F.sort_array(F.collect_set("c12")).alias("series_ids"), F.count(F.lit(1)).alias("shows"))
        .where(F.size("series_ids") >= 2)
    )


def shared_series_titles(tvshow: DataFrame) -> DataFrame:
    """Series id texts carried by two or more distinct titles."""
    return (
        tvshow.where(F.col("c12").isNotNull() & F.col("c00").isNotNull())
        .groupBy(F.col("c12").alias("series_id"))
        .agg(F.sort_array(F.collect_set("c00")).alias("titles"))
        .where(F.size("titles") >= 2)
    )


def unmatched_series(tvshow: DataFrame, catalog: DataFrame, language: str = "en") -> DataFrame:
    """Shows whose series id text is unusable ('unparsable') or unknown to the catalog ('unknown')."""
    shows = tvshow.select(
        F.col("idShow").alias("id_show"), F.col("c00").alias("title"), F.col("c12").alias("series_id"),
        parse_long("c12").alias("_series_no"),
    )
    known = catalog.where(F.col("language") == F.lit(language)).select(F.col("series_id").alias("_known")).distinct()
    joined = shows.join(known, F.col("_series_no") == F.col("_known"), "left")
    reason = (
        F.when(F.col("_series_no").isNull(), F.lit("unparsable"))
        .when(F.col("_known").isNull(), F.lit("unknown"))
    )
    return joined.select("id_show", "title", "series_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def approx_library_cardinalities(held_with_ids: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct titles, series ids, (title, season) groups and episode ids, in one pass.

    HyperLogLog sketches (Apache DataSketches) merge map-side, so the pass
    is one scan with a tiny final merge.  At ``lg_config_k`` 14 the relative
    standard error is below 1%, and small counts are exact because the sketch
    keeps its distinct hashes until it grows past a few thousand.  The sketch
    skips empty text, so every value gets a character in front.
    """
    def est(c):
        c = F.concat(F.lit("="), c.cast("string"))
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)).cast("double")

    group_key = F.when(
        F.col("title").isNotNull() & F.col("season").isNotNull(),
        F.to_json(F.array(F.col("title"), F.col("season"))),
    )
    return held_with_ids.agg(
        est(F.col("title")).alias("titles"),
        est(F.col("series_id")).alias("series_ids"),
        est(group_key).alias("groups"),
        est(F.col("id_episode")).alias("episodes"),
    )
