"""Keep the completeness audit current while held episode rows stream in.

The audit depends on the held rows only through two additive aggregates
(per-group counts with the smallest series id, and per-pair number copies;
see :mod:`gapwatch.plans.audit`).  Each micro-batch joins its new rows to the
library's seasons and shows and folds their aggregates into the stored ones, of
which it rewrites only the buckets it touches.  The result and reject tables are derived from the folded
aggregates, which are far smaller than the rows, after the last batch: so they
always follow the catalog, date and language of the call, and groups that
became complete drop out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch import schemas
from gapwatch.operators.holdings import group_aggregates, held_episodes, pair_numbers, season_shows
from gapwatch.plans.audit import audit_from_aggregates
from gapwatch.sources.library import Library
from gapwatch.streaming.common import file_stream, run_to_end, state_folder
from gapwatch.streaming.versioned import BucketedTables

GROUPS_SCHEMA = "title STRING, season STRING, local_episodes BIGINT, series_id STRING"
PAIRS_SCHEMA = "series_id STRING, season STRING, episode_no INT, copies BIGINT"


def fold_groups(stored: DataFrame | None, delta: DataFrame) -> DataFrame:
    both = delta if stored is None else stored.unionByName(delta)
    return both.groupBy("title", "season").agg(
        F.sum("local_episodes").cast("bigint").alias("local_episodes"), F.min("series_id").alias("series_id"),
    )


def fold_pairs(stored: DataFrame | None, delta: DataFrame) -> DataFrame:
    both = delta if stored is None else stored.unionByName(delta)
    return both.groupBy("series_id", "season", "episode_no").agg(F.sum("copies").cast("bigint").alias("copies"))


def stream_audit(spark: SparkSession, tvshow: DataFrame, seasons: DataFrame, episodes_path: str,
                 catalog: DataFrame, root: str, *, as_of, language: str = "en",
                 files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Run the streaming audit to the end of the available files; return (result, rejects)."""
    shows = season_shows(Library(tvshow=tvshow, seasons=seasons, episodeview=None))
    root = state_folder(spark, root, episodes_path, shows)
    tables = BucketedTables(spark, os.path.join(root, "tables"), {"groups": ["title", "season"], "pairs": ["series_id", "season"]})

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        held = held_episodes(Library(tvshow=tvshow, seasons=seasons, episodeview=batch))
        groups, pairs = group_aggregates(held).checkpoint(), pair_numbers(held).checkpoint()
        tables.fold("groups", batch_id, groups, lambda stored: fold_groups(stored, groups))
        tables.fold("pairs", batch_id, pairs, lambda stored: fold_pairs(stored, pairs))
        tables.commit(batch_id)

    stream = file_stream(spark, episodes_path, schemas.EPISODEVIEW, files_per_batch)
    run_to_end(stream.writeStream.foreachBatch(apply_batch), os.path.join(root, "progress"))
    groups, pairs = (
        spark.createDataFrame([], schema) if (stored := tables.read(name)) is None else stored
        for name, schema in (("groups", GROUPS_SCHEMA), ("pairs", PAIRS_SCHEMA)))
    run = audit_from_aggregates(groups, pairs, catalog, as_of=as_of, language=language)
    return run.result, run.rejects
