"""Daily counts of distinct catalog changes, kept while the feed streams in.

Distinct change rows are appended to a table partitioned by change day.
Each micro-batch first drops rows already stored -- an anti-join that reads
only the days the batch touches -- so redeliveries and re-run batches add
nothing.  Counts are one aggregation over that table; a late row simply
lands in, and updates, its own day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch import schemas
from gapwatch.operators.changes import CHANGE_COLUMNS
from gapwatch.streaming.common import file_stream, run_to_end, state_folder
from gapwatch.streaming.versioned import read_if_there

STORED = schemas.StructType([*[schemas.CATALOG_CHANGES[c] for c in CHANGE_COLUMNS], schemas.StructField("change_date", schemas.DateType())])


def utc_date(ts) -> "F.Column":
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / 86_400_000_000).cast("int"))


def stream_change_volume(spark: SparkSession, changes_path: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Run to the end of the available change files; return (change_date, op, changes, episodes)."""
    root = state_folder(spark, root, changes_path)
    store = os.path.join(root, "distinct_changes")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*CHANGE_COLUMNS).dropDuplicates().withColumn(
            "change_date", utc_date("changed_at")
        )
        stored = read_if_there(spark, store, STORED)
        if stored is not None:
            # A list of days, so that the scan skips the folders of all others.
            days = [r.change_date for r in rows.select("change_date").distinct().collect()]
            touched = F.col("change_date").isin([d for d in days if d is not None])
            stored = stored.where(touched | F.col("change_date").isNull() if None in days else touched)
            same = [rows[c].eqNullSafe(stored[c]) for c in CHANGE_COLUMNS]
            cond = same[0]
            for c in same[1:]:
                cond = cond & c
            rows = rows.join(stored, cond, "left_anti")
        # Rows of a day are brought together first, or every task would write a file for every day.
        rows.hint("rebalance", "change_date").write.mode("append").partitionBy("change_date").parquet(store)

    stream = file_stream(spark, changes_path, schemas.CATALOG_CHANGES, files_per_batch)
    run_to_end(stream.writeStream.foreachBatch(apply_batch), os.path.join(root, "progress"))
    stored = read_if_there(spark, store, STORED)
    if stored is None:
        return spark.createDataFrame([], "change_date DATE, op STRING, changes BIGINT, episodes BIGINT")
    return stored.groupBy("change_date", "op").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("episode_id").alias("episodes"),
    )
