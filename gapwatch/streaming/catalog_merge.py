"""Keep the catalog table current while the change feed streams in.

Each micro-batch is merged into the stored state with the merge that the batch
job uses (:func:`gapwatch.operators.changes.merge_changes`).  The state lies in
buckets of episodes, and a batch rewrites only those it touches.
Because the winner of every episode is decided by (changed_at, received_at)
and not by arrival, late rows cannot undo newer changes, redelivered rows
change nothing, and the final table does not depend on batch boundaries.
The stored state keeps deleted episodes as tombstones with the time of the
change that removed them, so a late, older upsert cannot bring one back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gapwatch import schemas
from gapwatch.operators.changes import CATALOG_COLUMNS, live_rows, merge_changes, merge_into_state
from gapwatch.streaming.common import file_stream, run_to_end, state_folder
from gapwatch.streaming.versioned import BucketedTables


def stream_merge_changes(spark: SparkSession, snapshot: DataFrame, changes_path: str, root: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Merge the change files under ``changes_path`` into ``snapshot``; return the current table.

    ``root`` holds the table versions and the stream's progress; running the
    function again resumes where the last run stopped, or starts over if the
    snapshot or a change file already read was replaced.
    """
    # Whatever changes in a catalog row, its time of update changes too.
    root = state_folder(spark, root, changes_path, snapshot.select("episode_id", "last_updated"))
    tables = BucketedTables(spark, os.path.join(root, "tables"), {"catalog": ["episode_id"]})

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if tables.latest(before=batch_id) is None:
            tables.write("catalog", batch_id, merge_changes(snapshot, batch, keep_deleted=True))
        else:
            tables.fold("catalog", batch_id, batch, lambda stored: merge_into_state(stored, batch))
        tables.commit(batch_id)

    stream = file_stream(spark, changes_path, schemas.CATALOG_CHANGES, files_per_batch)
    run_to_end(stream.writeStream.foreachBatch(apply_batch), os.path.join(root, "progress"))
    current = tables.read("catalog")
    return snapshot.select(*CATALOG_COLUMNS) if current is None else live_rows(current)
