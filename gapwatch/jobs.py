"""Packaged jobs: each reads the tables in one folder and returns its result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet table per relation (``tvshow.parquet``, ``seasons.parquet``,
``episodeview.parquet``, ``catalog_episodes.parquet``,
``catalog_changes.parquet``).  Jobs return DataFrames; audits write an
aggregate of the library to the shared checkpoint folder when called, merges and
streams their tables.  Audit jobs run as of :data:`AUDIT_DATE` in :data:`LANGUAGE`
unless told otherwise, so that reruns reproduce; call the functions in
:mod:`gapwatch.plans.audit` directly for other dates.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch import schemas
from gapwatch.operators import catalog as cat_ops
from gapwatch.operators import changes as chg_ops
from gapwatch.operators import diagnostics as diag
from gapwatch.operators import holdings as hold
from gapwatch.operators import renumbering, repair
from gapwatch.operators.clusters import title_series_clusters as _clusters
from gapwatch.plans import audit as audit_plan
from gapwatch.plans import acquisition, report, timeline
from gapwatch.session import scratch_path
from gapwatch.sources.catalog import (
    load_catalog_snapshot,
    read_catalog_changes,
    read_catalog_episodes,
    read_catalog_series,
)
from gapwatch.sources.library import read_parquet_library
from gapwatch.streaming.audit_stream import stream_audit
from gapwatch.streaming.catalog_merge import stream_merge_changes
from gapwatch.streaming.change_volume import stream_change_volume
from gapwatch.streaming.common import stream_root

AUDIT_DATE = dt.date(2027, 1, 1)
LANGUAGE = "en"
# Example series and season for the per-season listings: the daily soap.
EXAMPLE_SERIES = "79999"
EXAMPLE_SEASON = "1"
# Audit dates of the yearly history: 1 January of 2000 .. 2027.
HISTORY_DATES = [dt.date(y, 1, 1) for y in range(2000, 2028)]
DIFF_BEFORE = dt.date(2026, 1, 1)
SNAPSHOT_INSTANT = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
TOP_K = 20


def _path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def _held(spark, tables_dir):
    return hold.held_episodes(read_parquet_library(spark, tables_dir))


def _catalog(spark, tables_dir):
    return read_catalog_episodes(spark, _path(tables_dir, "catalog_episodes"))


def _series(spark, tables_dir):
    return read_catalog_series(spark, _path(tables_dir, "catalog_series"))


def _changes(spark, tables_dir):
    return read_catalog_changes(spark, _path(tables_dir, "catalog_changes"))


def _audit(spark, tables_dir, **kw) -> audit_plan.AuditResult:
    kw.setdefault("as_of", AUDIT_DATE)
    kw.setdefault("language", LANGUAGE)
    return audit_plan.audit(_held(spark, tables_dir), _catalog(spark, tables_dir), **kw)


# -- the audit and its steps ------------------------------------------------

def completeness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incomplete library seasons with held and aired counts and the missing numbers."""
    return _audit(spark, tables_dir).result


def season_status(spark, tables_dir):
    """Held and aired counts of every checked season, complete or not."""
    return _audit(spark, tables_dir).season_status


def audit_totals(spark, tables_dir):
    """One row: groups seen, checked, incomplete and rejected."""
    return _audit(spark, tables_dir).totals


def audit_rejects(spark, tables_dir):
    """Groups whose values stop an audit run, with the first reason."""
    return _audit(spark, tables_dir).rejects


def join_catalog(spark, tables_dir):
    return _audit(spark, tables_dir).join_catalog


def filter_incomplete(spark, tables_dir):
    return _audit(spark, tables_dir).filter_incomplete


def join_found(spark, tables_dir):
    return _audit(spark, tables_dir).join_found


def expected_episodes(spark, tables_dir):
    return _audit(spark, tables_dir).expected


def missing_episodes(spark, tables_dir):
    return _audit(spark, tables_dir).result.select("title", "season", "missing")


def missing_episodes_exploded(spark, tables_dir):
    """Missing episodes one per row, so no season needs a large list."""
    return _audit(spark, tables_dir).missing_exploded


def sort_episode_numbers(spark, tables_dir):
    """Found (with repeats) and missing numbers of audited seasons, numerically ordered."""
    run = _audit(spark, tables_dir)
    found = run.join_found.where(F.col("bad_numbers") == 0).select(
        F.col("title").alias("_t"), F.col("season").alias("_s"), "found",
    )
    res = run.result
    return res.join(
        found, res["title"].eqNullSafe(found["_t"]) & (res["season"] == found["_s"]), "left",
    ).select("title", "season", F.sort_array("found").alias("found"), F.sort_array("missing").alias("missing"))


def format_missing(spark, tables_dir):
    return report.with_missing_text(_audit(spark, tables_dir).result)


def format_season_label(spark, tables_dir):
    return report.with_season_label(_audit(spark, tables_dir).result)


def order_by_title(spark, tables_dir):
    return report.order_by_title(_audit(spark, tables_dir).result)


def specials_audit(spark, tables_dir):
    """The audit applied to the specials season (0), which the standard audit skips."""
    return _audit(spark, tables_dir, specials=True).result


def audit_by_language(spark, tables_dir):
    """The audit against every catalog language at once."""
    res = _audit(spark, tables_dir, language=None).result
    return res.select("language", "title", "season", "local_episodes", "aired_episodes", "missing")


def exact_gap_audit(spark, tables_dir):
    """Seasons lacking an aired number among the distinct numbers held under their own title."""
    return timeline.exact_gaps(_audit(spark, tables_dir))


def upcoming_episodes(spark, tables_dir):
    """Per checked season: catalog episodes dated on or after the audit date, and the next date."""
    counts = cat_ops.upcoming_counts(_catalog(spark, tables_dir), AUDIT_DATE, LANGUAGE)
    seasons = audit_plan.audited_seasons(hold.group_aggregates(_held(spark, tables_dir)), counts, ("upcoming", "next_air_date"))
    return seasons.where(F.col("upcoming") > 0).select("title", "season", "upcoming", "next_air_date")


def show_completeness_summary(spark, tables_dir):
    return timeline.show_summary(_audit(spark, tables_dir))


def top_incomplete_shows(spark, tables_dir):
    return timeline.top_incomplete(_audit(spark, tables_dir).result, TOP_K)


def out_of_range_holdings(spark, tables_dir):
    return timeline.out_of_range(_audit(spark, tables_dir))


def completeness_ratio_quantiles(spark, tables_dir):
    return timeline.ratio_quantiles(_audit(spark, tables_dir).season_status)


def missing_seasons(spark, tables_dir):
    held = hold.parse_numbers(_held(spark, tables_dir))
    aired = cat_ops.aired_counts(_catalog(spark, tables_dir), AUDIT_DATE, LANGUAGE)
    return timeline.missing_seasons(held, aired)


def audit_history(spark, tables_dir):
    """Audit counts at 1 January of every year 2000 .. 2027."""
    return timeline.audit_history(_held(spark, tables_dir), _catalog(spark, tables_dir), HISTORY_DATES, LANGUAGE)


def audit_diff(spark, tables_dir):
    """Seasons that became incomplete, were resolved or changed between two audit dates."""
    before, after = audit_plan.audits_at(_held(spark, tables_dir), _catalog(spark, tables_dir), [DIFF_BEFORE, AUDIT_DATE], LANGUAGE)
    return timeline.audit_diff(before.result, after.result)


def catalog_series_status(spark, tables_dir):
    """Audited seasons with their catalog series' status, network and first air date."""
    aired = cat_ops.aired_counts(_catalog(spark, tables_dir), AUDIT_DATE, LANGUAGE)
    return timeline.seasons_with_series(hold.group_aggregates(_held(spark, tables_dir)), aired, _series(spark, tables_dir), LANGUAGE)


def held_by_play_state(spark, tables_dir):
    """Watched and unwatched holdings of every audited season."""
    held = hold.held_episodes_with_ids(read_parquet_library(spark, tables_dir, schemas.EPISODE_FILES), "playCount", "lastPlayed")
    return timeline.play_states(held, cat_ops.aired_counts(_catalog(spark, tables_dir), AUDIT_DATE, LANGUAGE))


# -- acting on the findings ---------------------------------------------------

def episodes_to_acquire(spark, tables_dir):
    """Aired episodes of the held series that the library lacks, with name and air date."""
    return acquisition.episodes_to_acquire(
        _held(spark, tables_dir), _catalog(spark, tables_dir), _series(spark, tables_dir), AUDIT_DATE, LANGUAGE)


def suggest_series_ids(spark, tables_dir):
    """Catalog series for shows without a usable series id, by similar name and matching episodes."""
    lib = read_parquet_library(spark, tables_dir)
    return acquisition.suggest_series(lib.tvshow, hold.held_episodes(lib), _catalog(spark, tables_dir), _series(spark, tables_dir), LANGUAGE)


def library_repair(spark, tables_dir):
    """Write held rows with recovered numbers as a table that an audit reads, unreadable ones apart; return all of them."""
    path = scratch_path(spark, "library_repair", uuid.uuid4().hex)
    repair.write_repaired_library(repair.repaired_episodes(read_parquet_library(spark, tables_dir, schemas.EPISODE_FILES)), path)
    return repair.read_all_episodes(spark, path).select("id_episode", "title", "series_id", "season_no", "episode_no", "state")


def renumber_episodes(spark, tables_dir):
    """Write the held rows with the catalog's numbers as a table that an audit reads; return the rows numbered unlike the catalog."""
    path = scratch_path(spark, "renumber_episodes", uuid.uuid4().hex)
    library = read_parquet_library(spark, tables_dir, schemas.EPISODE_TITLES)
    renumbering.write_renumbered_library(library, _catalog(spark, tables_dir), path, LANGUAGE)
    return renumbering.read_misnumbered_episodes(spark, path)


def next_to_watch(spark, tables_dir):
    """The aired episode after the one played last in each series, and whether it is held."""
    held = hold.held_episodes_with_ids(read_parquet_library(spark, tables_dir, schemas.EPISODE_FILES), "lastPlayed")
    return acquisition.next_to_watch(held, _catalog(spark, tables_dir), _series(spark, tables_dir), AUDIT_DATE, LANGUAGE)


def library_backlog(spark, tables_dir):
    """Episodes of the held series that aired, arrived and were lacking, month by month."""
    held = hold.held_episodes_with_ids(read_parquet_library(spark, tables_dir, schemas.EPISODEVIEW_STREAM), "dateAdded")
    return acquisition.library_backlog(held, _catalog(spark, tables_dir), AUDIT_DATE, LANGUAGE)


def held_series_changes(spark, tables_dir):
    """Episodes that the change feed adds to, removes from or changes in the held series."""
    return chg_ops.held_series_changes(_held(spark, tables_dir), _catalog(spark, tables_dir), _changes(spark, tables_dir), LANGUAGE)


# -- library side -------------------------------------------------------------

def project_library(spark, tables_dir):
    return hold.project_library(read_parquet_library(spark, tables_dir).tvshow)


def held_episodes(spark, tables_dir):
    return _held(spark, tables_dir)


def parse_numbers(spark, tables_dir):
    return hold.parse_numbers(_held(spark, tables_dir))


def local_counts(spark, tables_dir):
    return hold.local_counts(_held(spark, tables_dir))


def series_for_group(spark, tables_dir):
    return hold.series_for_group(_held(spark, tables_dir))


def drop_specials(spark, tables_dir):
    return hold.drop_specials(hold.local_counts(_held(spark, tables_dir)))


def found_episodes(spark, tables_dir):
    return hold.found_episodes(hold.pair_numbers(_held(spark, tables_dir)))


def season_episodes(spark, tables_dir):
    return hold.season_episodes(_held(spark, tables_dir), EXAMPLE_SERIES, EXAMPLE_SEASON).select("title", "episode")


def order_episodes(spark, tables_dir):
    return hold.order_episodes(_held(spark, tables_dir), EXAMPLE_SERIES, EXAMPLE_SEASON)


def orphan_episodes(spark, tables_dir):
    return diag.orphan_episodes(read_parquet_library(spark, tables_dir))


def empty_library_seasons(spark, tables_dir):
    return diag.empty_library_seasons(read_parquet_library(spark, tables_dir))


def season_mismatch(spark, tables_dir):
    lib = read_parquet_library(spark, tables_dir)
    return diag.season_mismatch(lib, hold.held_episodes(lib))


def duplicate_holdings(spark, tables_dir):
    return diag.duplicate_holdings(hold.parse_numbers(_held(spark, tables_dir)))


def unparsable_library_values(spark, tables_dir):
    return diag.unparsable_library_values(hold.parse_numbers(_held(spark, tables_dir)))


def season_text_variants(spark, tables_dir):
    return diag.season_text_variants(hold.parse_numbers(_held(spark, tables_dir)))


def title_collisions(spark, tables_dir):
    return diag.title_collisions(read_parquet_library(spark, tables_dir).tvshow)


def shared_series_titles(spark, tables_dir):
    return diag.shared_series_titles(read_parquet_library(spark, tables_dir).tvshow)


def unmatched_series(spark, tables_dir):
    return diag.unmatched_series(read_parquet_library(spark, tables_dir).tvshow, _catalog(spark, tables_dir), LANGUAGE)


def title_series_clusters(spark, tables_dir):
    return _clusters(read_parquet_library(spark, tables_dir).tvshow)


def approx_library_cardinalities(spark, tables_dir):
    lib = read_parquet_library(spark, tables_dir)
    held = hold.held_episodes_with_ids(lib)
    return diag.approx_library_cardinalities(held)


# -- catalog side -------------------------------------------------------------

def catalog_snapshot_load(spark, tables_dir):
    return load_catalog_snapshot(_catalog(spark, tables_dir), LANGUAGE)


def has_aired(spark, tables_dir):
    return cat_ops.has_aired(_catalog(spark, tables_dir), AUDIT_DATE)


def aired_counts(spark, tables_dir):
    return cat_ops.aired_counts(_catalog(spark, tables_dir), AUDIT_DATE, LANGUAGE)


def catalog_date_quality(spark, tables_dir):
    return cat_ops.catalog_date_quality(_catalog(spark, tables_dir))


def catalog_grain_check(spark, tables_dir):
    return cat_ops.catalog_grain_check(_catalog(spark, tables_dir))


def catalog_season_summary(spark, tables_dir):
    return cat_ops.catalog_season_summary(_catalog(spark, tables_dir), AUDIT_DATE)


def catalog_language_coverage(spark, tables_dir):
    return cat_ops.catalog_language_coverage(_catalog(spark, tables_dir))


def catalog_heavy_series(spark, tables_dir):
    return cat_ops.catalog_heavy_series(_catalog(spark, tables_dir))


def catalog_changes_dedup(spark, tables_dir):
    return chg_ops.changes_dedup(_changes(spark, tables_dir))


def catalog_latest_changes(spark, tables_dir):
    return chg_ops.latest_changes(_changes(spark, tables_dir))


def catalog_snapshot_as_of(spark, tables_dir):
    return chg_ops.snapshot_as_of(_catalog(spark, tables_dir), _changes(spark, tables_dir), SNAPSHOT_INSTANT)


def merged_catalog_path(spark, tables_dir) -> str:
    return stream_root(spark, "catalog_merge_batch", os.path.abspath(tables_dir))


def catalog_snapshot_merge(spark, tables_dir):
    """Merge the change feed into the snapshot and write the current catalog table."""
    return chg_ops.write_merged_catalog(
        spark, _catalog(spark, tables_dir), _changes(spark, tables_dir), merged_catalog_path(spark, tables_dir),
    )


def completeness_audit_current_catalog(spark, tables_dir):
    """The audit against the catalog after the change feed has been merged in."""
    current = catalog_snapshot_merge(spark, tables_dir)
    return audit_plan.audit(_held(spark, tables_dir), current, as_of=AUDIT_DATE, language=LANGUAGE).result


# -- streaming ----------------------------------------------------------------

def catalog_changes_stream_merge(spark, tables_dir):
    changes_path = _path(tables_dir, "catalog_changes")
    root = stream_root(spark, "catalog_changes_stream_merge", os.path.abspath(tables_dir))
    return stream_merge_changes(spark, _catalog(spark, tables_dir), changes_path, root)


def completeness_audit_stream(spark, tables_dir):
    lib = read_parquet_library(spark, tables_dir)
    root = stream_root(spark, "completeness_audit_stream", os.path.abspath(tables_dir))
    result, _rejects = stream_audit(
        spark, lib.tvshow, lib.seasons, _path(tables_dir, "episodeview"), _catalog(spark, tables_dir), root,
        as_of=AUDIT_DATE, language=LANGUAGE,
    )
    return result


def daily_change_volume(spark, tables_dir):
    root = stream_root(spark, "daily_change_volume", os.path.abspath(tables_dir))
    return stream_change_volume(spark, _path(tables_dir, "catalog_changes"), root)


# -- scheduled report ---------------------------------------------------------

def scheduled_audit_report(spark: SparkSession, tables_dir: str, report_path: str,
                           as_of=AUDIT_DATE, language: str = LANGUAGE) -> None:
    """Merge the change feed into the catalog table, audit against it and write the CSV report.

    The merged catalog is written first; the report is written only when no
    library group is rejected against it, so a failing run leaves the
    previous report untouched.
    """
    current = catalog_snapshot_merge(spark, tables_dir)
    run = audit_plan.audit(_held(spark, tables_dir), current, as_of=as_of, language=language)
    report.write_report_csv(run, report_path)
