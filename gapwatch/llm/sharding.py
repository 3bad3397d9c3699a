"""Put documents into shards of nearly equal size by a histogram sort.

Documents are sorted by a key made of 40 bits of their text's hash and 23 bits
of their id's hash, so a shard reads in shuffled order and equal texts lie side
by side.  The splitters between the ranges of the sort are found by counting,
not sampling: each round splits the still open intervals of the key space into
cells, counts the exact bytes in every cell over all partitions, and keeps the
boundary next to each target, until every splitter is within the tolerance.
Then the documents are exchanged once.

A group of equal texts is cut between shards only if it is larger than the
tolerance allows; a group that holds a third of all rows spreads over as many
shards as it takes.  NULL texts have size 1 and count as one group.  Rows that
repeat whole stay together.  Columns of the documents are kept, whatever their
names.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwatch.llm.common import read_documents
from gapwatch.session import checkpoint_dir

KEY_BITS, TIE_BITS = 63, 23
FIRST_BITS, NEXT_BITS = 12, 8


def document_size(text: Column) -> Column:
    """Bytes that a document takes: its text in UTF-8 and one byte for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def sort_key(text: Column, doc_id: Column) -> Column:
    high = F.shiftrightunsigned(F.xxhash64(text), 64 - (KEY_BITS - TIE_BITS))
    low = F.shiftrightunsigned(F.xxhash64(doc_id), 64 - TIE_BITS)
    return F.shiftleft(high, TIE_BITS).bitwiseOR(low)


def find_splitters(sizes: DataFrame, targets: list[float], tolerance: float) -> list[int]:
    """Key boundaries with as many bytes below them as ``targets`` says, within ``tolerance`` bytes.

    ``sizes`` has one row per document with ``key`` and ``size``.  Each round
    gathers one row for each cell of the open intervals, which the number of
    splitters bounds, not the data.
    """
    best = [(abs(t), 0) for t in targets]  # error and boundary so far
    open_cells = {0: (0, set(range(len(targets))))}  # start of a cell: bytes below it, splitters inside
    width = KEY_BITS
    while open_cells and width > 0:
        step = min(FIRST_BITS if width == KEY_BITS else NEXT_BITS, width)
        rows = sizes if width == KEY_BITS else sizes.where(F.shiftright("key", width).isin([c >> width for c in open_cells]))
        width -= step
        cells = rows.groupBy(F.shiftright("key", width).alias("cell")).agg(F.sum("size").alias("bytes")).collect()
        inside = {}
        for start, (below, splitters) in open_cells.items():
            own = sorted((r.cell << width, r.bytes) for r in cells if r.cell >> step == start >> (width + step))
            edges = np.concatenate([[below], below + np.cumsum([b for _, b in own])])
            for s in splitters:
                at = int(np.clip(np.searchsorted(edges, targets[s], side="right") - 1, 0, len(own) - 1))
                for edge, boundary in ((edges[at], own[at][0]), (edges[at + 1], own[at][0] + (1 << width))):
                    best[s] = min(best[s], (abs(float(edge) - targets[s]), boundary))
                if best[s][0] > tolerance:
                    inside.setdefault(own[at][0], (float(edges[at]), set()))[1].add(s)
        open_cells = inside
    return sorted(boundary for _, boundary in best)


def shard_documents(documents: DataFrame, shards: int = 8, tolerance: float = 0.02) -> DataFrame:
    """The rows of ``documents`` as ``document``, each with ``size``, ``shard`` and gapless ``slot``.

    ``tolerance``: the share of a shard's bytes by which a boundary may miss its target.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    keyed = documents.select(
        F.struct("*").alias("document"), document_size(F.col("text")).alias("size"), sort_key(F.col("text"), F.col("doc_id")).alias("key"))
    sizes = keyed.select("key", "size").checkpoint()
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("n")).first().n
    if not total:
        return keyed.select("document", "size", F.lit(0).alias("shard"), F.lit(0).cast("bigint").alias("slot"))
    # Several sort ranges make a shard, so that no task sorts a whole one.
    each = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    ranges = shards * each
    splitters = np.array(find_splitters(sizes, [total * i / shards for i in range(1, shards)], tolerance * total / shards), dtype=np.int64)
    finer = [total * i / ranges for i in range(1, ranges) if i % each]
    within = np.array(find_splitters(sizes, finer, 0.2 * total / ranges), dtype=np.int64)
    bounds = np.sort(np.concatenate([splitters, within]))

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, key.to_numpy(), side="right").astype(np.int32))

    @F.pandas_udf("int")
    def shard_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key.to_numpy(), side="right").astype(np.int32))

    # One row for each range that has documents: as many as there are splitters.
    counts = sizes.groupBy(range_of("key").alias("range"), shard_of("key").alias("shard")).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("range", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_range = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return (
        keyed.withColumn("range", range_of("key"))
        .repartitionById(ranges, F.col("range"))
        .sortWithinPartitions("key", F.col("document.doc_id"))
        .withColumn("in_range", in_range)
        .join(F.broadcast(before), "range")
        .select("document", "size", "shard", (F.col("before") + F.col("in_range")).alias("slot"))
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document among eight shards of nearly equal bytes."""
    text = F.coalesce(F.col("document.text"), F.lit(""))
    return shard_documents(read_documents(spark, tables_dir)).select(
        "document.doc_id", "size", F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
