"""Distributed 1-based positions in a total order.

A window with ``orderBy`` and no partition key runs in one task.  Here the rows
are dealt into sorted ranges instead and written to the shared checkpoint folder
once, each with its range and its place there.  Range limits come from a sample
that may differ from run to run, so both the places and the rows counted before
each range are taken from that one copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.session import checkpoint_dir

# monotonically_increasing_id holds the partition above and the row's place below this bit.
PLACE_BITS = 33


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  num_ranges: int | None = None) -> DataFrame:
    """Add a BIGINT column ``name``: the row's 1-based place in ``order``."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    placed = (
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place"))
        .checkpoint()
        .select("row", F.shiftright("place", PLACE_BITS).alias("range"), F.col("place").bitwiseAND((1 << PLACE_BITS) - 1).alias("place"))
    )
    before = (
        placed.groupBy("range").agg(F.count(F.lit(1)).alias("rows"))
        .select("range", F.coalesce(F.sum("rows").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    )
    # ``before`` has one row per range, at most ``n`` rows: a proven bound.
    return placed.join(F.broadcast(before), "range").select("row.*", (F.col("before") + F.col("place") + 1).cast("bigint").alias(name))
