"""Pack documents into as few fixed-length token sequences as possible.

Documents longer than a sequence are cut into full pieces; only the first piece
may be shorter.  Whatever the size of the corpus, pieces have at most
``capacity`` different lengths, so the packing problem is a histogram of that
many counts.  The driver solves it in two steps:

* Martello and Toth's reduction: while some set of at most three lengths
  provably dominates every other way of filling a sequence that holds the
  longest piece left, fix it, as often as the counts allow.
* Best fit, longest first, for what remains.

The plan says which lengths share a sequence and how often.  Every piece then
finds its place from its length and its rank among the pieces of that length.

NULL texts count as empty: one piece with just the end id.  Repeated rows are
packed as often as they come.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwatch.llm.common import read_documents, staged, texts
from gapwatch.llm.subwords import default_tokenizer, encoder

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>, part int, rank_in_part bigint"
BATCH_TOKENS = 2_000_000


def cut_into_pieces(documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Token pieces of all documents, each with its rank among those of its length in the same task."""

    def cut(batches):
        encode_text, end, part = encoder(tokenizer_path).encode, np.uint32(end_id).tobytes(), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)

        def batch(rows, ids):
            columns = list(zip(*rows))
            offsets = np.concatenate([[0], np.cumsum(columns[3])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            first = [pa.array(c, k) for c, k in zip(columns, kinds)]
            return pa.RecordBatch.from_arrays(
                [*first[:5], lists, pa.array(np.full(len(rows), part, np.int32)), first[5]],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "part", "rank_in_part"])

        for incoming in batches:
            rows, ids, size = [], [], 0
            for doc_id, text in zip(incoming.column(0).to_pylist(), incoming.column(1)):
                tokens = encode_text(text.as_py()) + end
                n = len(tokens) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    own = tokens[4 * a : 4 * b]
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(own), int(seen[b - a])))
                    ids.append(own)
                    seen[b - a] += 1
                size += n
                if size >= BATCH_TOKENS:
                    yield batch(rows, ids)
                    rows, ids, size = [], [], 0
            if rows:
                yield batch(rows, ids)

    return texts(documents).withColumn("doc_id", F.col("doc_id").cast("bigint")).mapInArrow(cut, PIECES)


class Lengths:
    """How many pieces of each length are still to be packed."""

    def __init__(self, counts: dict[int, int]):
        self.count = defaultdict(int, {k: v for k, v in counts.items() if v > 0})

    def take(self, group: tuple[int, ...], times: int) -> None:
        for length in group:
            self.count[length] -= times

    def times(self, group: tuple[int, ...]) -> int:
        """How often the whole group can still be taken."""
        return min(self.count[x] // group.count(x) for x in set(group))

    def largest(self, room: int, used: tuple[int, ...]) -> int:
        """The greatest length that fits into ``room`` beside ``used``, or 0."""
        return next((x for x in range(room, 0, -1) if self.count.get(x, 0) > used.count(x)), 0)

    def smallest(self, used: tuple[int, ...], n: int) -> list[int]:
        """The ``n`` shortest pieces left beside ``used``, or fewer."""
        out: list[int] = []
        for x in sorted(k for k, v in self.count.items() if v > 0):
            out += [x] * min(n - len(out), self.count[x] - used.count(x))
            if len(out) == n:
                break
        return out


def dominating_group(left: Lengths, longest: int, capacity: int) -> tuple[int, ...] | None:
    """A group with ``longest`` that is at least as good as any other such group, if one is provable.

    One group dominates another if the other's pieces fit into the places of its own.
    """
    room = capacity - longest
    partner = left.largest(room, (longest,))
    if not partner:
        return (longest,)
    least = left.smallest((longest,), 3)
    if partner == room or len(least) < 2 or least[0] + least[1] > room:
        return (longest, partner)
    if len(least) == 3 and sum(least) <= room:
        return None
    # At most two pieces fit beside the longest: the lesser of any two is at most ``lesser``.
    third = left.largest(room - partner, (longest, partner))
    lesser = next((x for x in range(room // 2, 0, -1) if left.count.get(x, 0) > (x == longest)
                   and any(left.count.get(y, 0) > (y == longest) + (y == x) for y in range(x, room - x + 1))), 0)
    if third >= lesser:
        return (longest, partner, third)
    return None


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Groups of lengths that share a sequence, each with the number of such sequences."""
    left, plan = Lengths(counts), []
    for longest in range(capacity, 0, -1):
        while left.count.get(longest, 0) > 0 and (group := dominating_group(left, longest, capacity)):
            plan.append((group, times := left.times(group)))
            left.take(group, times)
    # Best fit: sequences begun, by the room that they still have.
    begun: dict[int, list[list]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        todo = left.count.get(length, 0)
        while todo > 0:
            room = next((r for r in range(length, capacity) if begun.get(r)), capacity)
            group, there = begun[room].pop() if room < capacity else ((), todo)
            each = min(room // length, todo)
            times = min(there, todo // each)
            if there > times and room < capacity:
                begun[room].append([group, there - times])
            begun[room - each * length].append([group + (length,) * each, times])
            todo -= each * times
    plan += [(group, times) for groups in begun.values() for group, times in groups if times]
    return plan


def places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: first ranks of runs of pieces, with the first sequence and the offset of each run."""
    runs, sequence = defaultdict(lambda: ([0], [], [])), 0
    for group, times in plan:
        offset = 0
        for length in group:
            ranks, sequences, offsets = runs[length]
            ranks.append(ranks[-1] + times)
            sequences.append(sequence)
            offsets.append(offset)
            offset += length
        sequence += times
    return {k: (np.array(a[:-1]), np.array(b), np.array(c)) for k, (a, b, c) in runs.items()}


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Every piece with its ids, its sequence and its offset there.

    Columns: ``doc_id, piece, start, length, ids_crc32, ids, sequence_id, offset``.
    """
    pieces = staged(cut_into_pieces(documents, tokenizer_path, end_id, capacity), "pieces", compression="zstd")
    by_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    histogram = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    where = places(pack_lengths(histogram, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        sequence, offset = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
        for one in np.unique(lengths):
            own = lengths == one
            first, sequences, offsets = where[int(one)]
            run = np.searchsorted(first, ranks[own], side="right") - 1
            sequence[own], offset[own] = sequences[run] + ranks[own] - first[run], offsets[run]
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (
        pieces.join(before, ["part", "length"])
        .withColumn("place", place("length", F.col("before") + F.col("rank_in_part")))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "ids", "place.sequence_id", "place.offset")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of all documents lies in sequences of 1024 tokens."""
    return pack_documents(read_documents(spark, tables_dir), default_tokenizer()).drop("ids")
