"""Audit views built on one or more audit runs: history, diffs and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.functions.parsing import air_date
from gapwatch.operators.catalog import aired_counts_at
from gapwatch.operators.holdings import groups_from_aggregate, pairs_from_aggregate
from gapwatch.plans.audit import AuditResult, audited_seasons, group_status, held_numbers
from gapwatch.sources.catalog import series_in

QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def _same_group(left: DataFrame, right: DataFrame, lt="title", ls="season", rt="_t", rs="_s"):
    # Titles may be NULL and NULL is one group, so titles match null-safely.
    return left[lt].eqNullSafe(right[rt]) & (left[ls] == right[rs])


def exact_gaps(run: AuditResult) -> DataFrame:
    """Checked seasons missing some aired number among the distinct numbers held under their own title."""
    expanded = run.season_status.where(F.col("aired_episodes") > 0).select(
        "title", "season", "aired_episodes",
        F.explode(F.sequence(F.lit(1), F.col("aired_episodes").cast("int"))).alias("episode_no"),
    )
    own = run.numbers.where(F.col("episode_no").isNotNull()).select(
        F.col("title").alias("_t"), F.col("season").alias("_s"), F.col("episode_no").alias("_n"),
    ).dropDuplicates()
    joined = expanded.join(own, _same_group(expanded, own) & (expanded["episode_no"] == own["_n"]), "left")
    return (
        joined.groupBy("title", "season", "aired_episodes")
        .agg(
            F.count_if(F.col("_n").isNotNull()).alias("distinct_held"),
            F.sort_array(F.collect_list(F.when(F.col("_n").isNull(), F.col("episode_no")))).alias("missing"),
        )
        .where(F.size("missing") > 0)
        .select("title", "season", "aired_episodes", "distinct_held", "missing")
    )


def out_of_range(run: AuditResult) -> DataFrame:
    """Held numbers below 1 or above the aired count of their checked season."""
    counts = (
        run.numbers.where(F.col("episode_no").isNotNull())
        .groupBy(F.col("title").alias("_t"), F.col("season").alias("_s"), "episode_no")
        .agg(F.sum("copies").cast("bigint").alias("copies"))
    )
    st = run.season_status.select("title", "season", "aired_episodes")
    return (
        st.join(counts, _same_group(st, counts))
        .where((F.col("episode_no") < 1) | (F.col("episode_no") > F.col("aired_episodes")))
        .select("title", "season", "episode_no", "copies", "aired_episodes")
    )


def show_summary(run: AuditResult) -> DataFrame:
    """Per title: seasons checked and incomplete, episodes held, aired and missing."""
    st = run.season_status
    res = run.result.select(F.col("title").alias("_t"), F.col("season").alias("_s"), F.size("missing").alias("_m"))
    return (
        st.join(res, _same_group(st, res), "left")
        .groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("seasons_checked"),
            F.count("_m").alias("seasons_incomplete"),
            F.sum("local_episodes").cast("bigint").alias("held"),
            F.sum("aired_episodes").cast("bigint").alias("aired"),
            F.coalesce(F.sum("_m"), F.lit(0)).cast("bigint").alias("missing"),
        )
    )


def top_incomplete(result: DataFrame, k: int) -> DataFrame:
    """The k titles missing the most aired episodes.

    ``orderBy().limit(k)`` runs as a per-partition top-k followed by a merge
    of k rows per partition; only those k rows are ranked.
    """
    order = [F.col("missing_total").desc(), F.col("title").asc_nulls_last()]
    per_title = result.groupBy("title").agg(
        F.sum(F.size("missing")).cast("bigint").alias("missing_total"),
        F.count(F.lit(1)).alias("incomplete_seasons"),
    )
    top = per_title.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "title", "missing_total", "incomplete_seasons",
    )


def ratio_quantiles(season_status: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of held/aired over checked seasons with something aired.

    ``percentile_approx`` keeps a bounded summary per task and merges them;
    its rank error is at most n / ``accuracy``.
    """
    values = season_status.where(F.col("aired_episodes") > 0).select(
        (F.col("local_episodes") / F.col("aired_episodes")).cast("double").alias("ratio")
    )
    summary = values.agg(F.percentile_approx("ratio", list(quantiles), accuracy).alias("p"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return summary.select(F.inline(F.arrays_zip(qs, F.col("p")))).toDF("quantile", "ratio")


def seasons_with_series(groups: DataFrame, aired: DataFrame, series: DataFrame, language: str = "en") -> DataFrame:
    """Audited seasons with the status, network and first air date of their catalog series.

    Only the series' row in ``language`` counts.  A season without one stays, with these columns NULL.
    """
    own = series_in(series, language).select(
        F.col("series_id").alias("series_no"), "status", "network",
        air_date("first_aired", series.schema["first_aired"].dataType).alias("first_aired"))
    return audited_seasons(groups, aired).join(own, "series_no", "left").select(
        "title", "season", "series_no", "local_episodes", "aired_episodes", "incomplete", "status", "network", "first_aired")


def play_states(held: DataFrame, aired: DataFrame) -> DataFrame:
    """Per audited season: watched and unwatched held rows, their shares of the aired episodes and when one was last played.

    ``held`` has ``playCount`` and ``lastPlayed``.  A row is watched if its play count is above 0.
    """
    watched = F.coalesce(F.col("playCount") > 0, F.lit(False))
    groups = held.groupBy("title", "season").agg(
        F.count(F.lit(1)).alias("local_episodes"), F.min("series_id").alias("series_id"),
        F.count_if(watched).alias("watched"), F.count_if(~watched).alias("unwatched"), F.max("lastPlayed").alias("last_played"))

    def share(count):
        return F.when(F.col("aired_episodes") > 0, F.col(count) / F.col("aired_episodes")).alias(f"{count}_ratio")

    return audited_seasons(groups, aired).select(
        "title", "season", "aired_episodes", "watched", "unwatched", share("watched"), share("unwatched"), "last_played")


def missing_seasons(parsed: DataFrame, aired: DataFrame) -> DataFrame:
    """Aired catalog seasons of held series of which the library holds no episode."""
    held = parsed.where(F.col("series_no").isNotNull())
    titles = held.groupBy(F.col("series_no").alias("_series")).agg(
        F.sort_array(F.collect_set("title")).alias("titles")
    )
    held_seasons = held.where(F.col("season_no").isNotNull()).select(
        F.col("series_no").alias("_hs"), F.col("season_no").alias("_hn"),
    ).dropDuplicates()
    a = aired.where((F.col("season") > 0) & (F.col("aired_episodes") > 0))
    return (
        a.join(titles, a["series_id"] == titles["_series"])
        .join(held_seasons, (F.col("series_id") == F.col("_hs")) & (F.col("season") == F.col("_hn")), "left_anti")
        .select("series_id", "season", "aired_episodes", "titles")
    )


def audit_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Seasons new, resolved or changed between two audit results."""
    a = before.select(
        F.col("title").alias("_ta"), F.col("season").alias("_sa"), F.col("aired_episodes").alias("aired_before"),
        F.col("missing").alias("missing_before"), F.lit(True).alias("_in_a"),
    )
    b = after.select(
        F.col("title").alias("_tb"), F.col("season").alias("_sb"), F.col("aired_episodes").alias("aired_after"),
        F.col("missing").alias("missing_after"), F.lit(True).alias("_in_b"),
    )
    j = a.join(b, a["_ta"].eqNullSafe(b["_tb"]) & (a["_sa"] == b["_sb"]), "full")
    change = (
        F.when(F.col("_in_b").isNull(), F.lit("resolved"))
        .when(F.col("_in_a").isNull(), F.lit("new"))
        .when(
            ~F.col("aired_before").eqNullSafe(F.col("aired_after"))
            | ~F.col("missing_before").eqNullSafe(F.col("missing_after")),
            F.lit("changed"),
        )
    )
    return j.select(
        F.when(F.col("_in_a"), F.col("_ta")).otherwise(F.col("_tb")).alias("title"),
        F.coalesce("_sa", "_sb").alias("season"),
        change.alias("change"), "aired_before", "aired_after", "missing_before", "missing_after",
    ).where(F.col("change").isNotNull())


def audit_history(held: DataFrame, catalog: DataFrame, dates: list, language: str = "en") -> DataFrame:
    """Checked, incomplete, missing and rejected counts at each of several audit dates.

    The catalog is read once: one aggregation yields every season's aired
    count at every date.  Since aired counts only grow with the date, a group
    incomplete at some date is incomplete at the last one, so the missing
    numbers are computed once, at the largest aired count, and each date
    keeps those up to its own count.
    """
    spark = held.sparkSession
    numbers = held_numbers(held)
    groups, pairs = groups_from_aggregate(numbers), pairs_from_aggregate(numbers)
    aired = aired_counts_at(catalog, dates, language).withColumn("aired_episodes", F.array_max("aired")).checkpoint()
    status = group_status(groups, pairs, aired, carry=("aired",))
    top = AuditResult(status=status, pairs=pairs).result.select(
        F.col("title").alias("_t"), F.col("season").alias("_s"), "missing",
    )
    n = len(dates)
    rows = status.join(top, _same_group(status, top), "left").select(
        "checked", "catalog_rows", "local_episodes", "bad_numbers", "missing",
        F.when(F.col("reason") != F.lit("episode"), F.col("reason")).alias("static_reason"),
        F.posexplode(F.coalesce("aired", F.array_repeat(F.lit(None).cast("bigint"), n))).alias("idx", "a"),
    )
    in_status = F.col("checked") & F.col("catalog_rows").isNotNull()
    incomplete = in_status & F.coalesce(F.col("local_episodes") < F.col("a"), F.lit(False))
    audited = incomplete & (F.col("bad_numbers") == 0)
    rejected = F.col("static_reason").isNotNull() | (incomplete & (F.col("bad_numbers") > 0))
    per_date = rows.groupBy("idx").agg(
        F.count_if(in_status).alias("checked"),
        F.count_if(audited).alias("incomplete"),
        F.sum(F.when(audited, F.size(F.filter("missing", lambda x: x <= F.col("a"))))).alias("missing_total"),
        F.count_if(rejected).alias("rejected"),
    )
    # The date list is the caller's parameter: a few rows.
    date_rows = spark.createDataFrame([(i, d) for i, d in enumerate(dates)], "idx INT, as_of DATE")
    return date_rows.join(per_date, "idx", "left").select(
        "as_of",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["checked", "incomplete", "missing_total", "rejected"]],
    )
