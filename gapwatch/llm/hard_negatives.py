"""Mine hard negatives: rows of another label that score nearly as high as an anchor's own kind.

Vectors are rounded down to whole multiples of ``1 / scale``, so that scores are
integers and equal on every machine.  They are multiplied in a residue number
system: each prime of a few small ones has its own float32 matrix product, whose
sums stay below 2^24 and are therefore exact, and Chinese remaindering gives the
signed score.  There are as many primes as the greatest score can need.

The table is read twice.  The first reading finds each anchor's positives, the
best rows of its own label; the second finds, for each positive, the best rows
of other labels whose score lies in a window below the positive's.  Rows are
dealt into chunks of bounded size by a hash of their id, whatever their label.
Anchors pass by each chunk in small batches, and chunks pass on a few rows for
each anchor, which a window function merges.

Rows without a label or vector, or with a component that is missing or not
finite, take no part; nor do those whose score with themselves exceeds a BIGINT.
Short vectors are filled up with zeros.  Of rows that share an id, the one with
the least label and vector counts.  An anchor is no partner of itself.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.session import checkpoint_dir

CHUNK_COMPONENTS = 1 << 22
TILE_ROWS, TILE_ANCHORS = 8192, 32
EXACT = 1 << 24
# So many components are multiplied at a time; longer vectors add up their blocks.
BLOCK = 1024


@cache
def moduli(width: int, greatest: int) -> list[int]:
    """Primes small enough for exact float32 sums over ``width`` components, enough for scores up to ``greatest``."""
    half = int((EXACT / max(1, min(width, BLOCK))) ** 0.5)
    primes, product, p = [], 1, 2 * min(half, 2000) + 1
    while product <= 2 * greatest + 1:
        if all(p % q for q in range(3, int(p**0.5) + 1, 2)):
            primes.append(p)
            product *= p
        p -= 2
    return primes


def balanced(values: np.ndarray, p: int) -> np.ndarray:
    """Remainders between ``-p / 2`` and ``p / 2``."""
    return values - p * np.rint(values / p)


class Residues:
    """Whole vectors modulo each prime, as float32 matrices."""

    def __init__(self, vectors: np.ndarray, primes: list[int]):
        half = [p // 2 for p in primes]
        self.parts = [((vectors + h) % p - h).astype(np.float32) for p, h in zip(primes, half)]


def scores(anchors: Residues, rows: Residues, primes: list[int], part: slice) -> np.ndarray:
    """Exact scores of all anchors with the rows in ``part``."""
    digits: list[np.ndarray] = []
    total, weight = None, 1
    for k, (p, a, b) in enumerate(zip(primes, anchors.parts, rows.parts)):
        rest = 0.0
        for i in range(0, a.shape[1], BLOCK):
            rest = balanced(rest + (a[:, i : i + BLOCK] @ b[part, i : i + BLOCK].T).astype(np.float64), p)
        # Take out the digits found so far: what is left, divided by the earlier primes, is the next digit.
        for q, digit in zip(primes, digits):
            rest = balanced((rest - digit) * pow(q, -1, p), p)
        digits.append(rest)
        step = rest.astype(np.int64) * np.int64(weight)
        total = step if total is None else total + step
        weight = (weight * p + (1 << 63)) % (1 << 64) - (1 << 63)
    return total


def best(row: np.ndarray, allowed: np.ndarray, n: int) -> list[int]:
    """Places of the ``n`` highest allowed scores, the first of equal ones first."""
    left = np.where(allowed, row, np.iinfo(np.int64).min)
    found = []
    for _ in range(min(n, int(np.count_nonzero(allowed)))):
        found.append(int(left.argmax()))
        left[found[-1]] = np.iinfo(np.int64).min
    return found


def window(score: int, least_percent: int, most_percent: int) -> tuple[int, int]:
    """Scores ``s`` with ``least_percent * score <= 100 * s <= most_percent * score``."""
    return -(-least_percent * score // 100), most_percent * score // 100


def matrix(lists: pa.Array, width: int, scale: int) -> np.ndarray:
    """Vectors as whole numbers, filled up with zeros."""
    out = np.zeros((len(lists), width))
    lengths = lists.value_lengths().to_numpy()
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return np.floor(out * scale).astype(np.int64)


class Chunk:
    """The rows of one chunk, ordered by label and id."""

    def __init__(self, batches: list[pa.RecordBatch], width: int, scale: int, primes: list[int]):
        rows = pa.Table.from_batches(batches).combine_chunks()
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        # Rows come by label and vector: of those that share an id, the first counts.
        first = np.sort(np.unique(ids, return_index=True)[1])
        first = first[np.lexsort((ids[first], labels[first]))]
        self.ids, self.labels = ids[first], labels[first]
        self.vectors = Residues(matrix(rows["embedding"].combine_chunks(), width, scale)[first], primes)

    def scored(self, anchors: Residues, n: int, primes: list[int]) -> np.ndarray:
        out = np.empty((n, len(self.ids)), np.int64)
        for i in range(0, len(self.ids), TILE_ROWS):
            out[:, i : i + TILE_ROWS] = scores(anchors, self.vectors, primes, slice(i, i + TILE_ROWS))
        return out


def passed_by(rows: DataFrame, anchors: DataFrame, chunks: int, width: int, greatest: int, scale: int, select, schema: str) -> DataFrame:
    """Show every anchor to every chunk of rows; ``select`` picks what each chunk passes on.

    ``select(chunk, scores, anchor)`` gives tuples of BIGINTs that fit ``schema``.
    """
    primes = moduli(width, greatest)
    columns = ["chunk", "is_anchor", "vec_id", "label", "embedding", "positives"]
    dealt = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int").alias("chunk"), F.lit(False).alias("is_anchor"), "vec_id", "label", "embedding",
                        F.lit(None).cast("array<struct<id: bigint, score: bigint>>").alias("positives"))
    shown = anchors.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))).withColumn("is_anchor", F.lit(True))
    names = [field.split()[0] for field in schema.split(", ")]

    def mined(batches):
        waiting, chunk, number = [], None, None
        for batch in batches:
            kinds = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(kinds)) + 1), len(kinds)] if len(kinds) else []
            for a, b in zip(cuts, cuts[1:]):
                part, own = batch.slice(a, b - a), int(kinds[a]) // 2
                if own != number:
                    waiting, chunk, number = [], None, own
                if kinds[a] % 2 == 0:
                    waiting.append(part)
                    continue
                if waiting:
                    chunk, waiting = Chunk(waiting, width, scale, primes), []
                if chunk is None:
                    continue
                for i in range(0, b - a, TILE_ANCHORS):
                    tile = part.slice(i, TILE_ANCHORS)
                    found = chunk.scored(Residues(matrix(tile.column(4), width, scale), primes), len(tile), primes)
                    asked = zip(tile.column(2).to_pylist(), tile.column(3).to_pylist(), tile.column(5).to_pylist())
                    out = [row for line, anchor in zip(found, asked) for row in select(chunk, line, anchor)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * len(names))], names)

    everything = dealt.unionByName(shown.select(columns))
    return (everything.repartitionById(chunks, F.col("chunk"))
            .sortWithinPartitions("chunk", "is_anchor", "label", "embedding", "vec_id").mapInArrow(mined, schema))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows ``vec_id, label, embedding``.

    For each anchor and each of its ``positives`` highest rows of the same label,
    the ``negatives`` highest rows of other labels that score between
    ``least_percent`` and ``most_percent`` of the positive.  Of equal scores, the
    smaller id comes first.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "embedding", is_anchor.alias("is_anchor")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable)
    norm = F.aggregate(whole, F.lit(0.0), lambda total, x: total + x * x)
    # A little below 2^63, as the norm is a rounded sum.
    rows = rows.where(norm < 9.2e18)
    count, width, greatest = rows.agg(F.count(F.lit(1)), F.max(F.size("embedding")), F.max(norm)).first()
    width, greatest = max(width or 0, 1), int((greatest or 0) * (1 + 1e-9)) + 1
    chunks = max(spark.sparkContext.defaultParallelism, -(-count * width // CHUNK_COMPONENTS))
    anchors = rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("own")).select("vec_id", "own.*")
    rows = rows.drop("is_anchor")

    def of_same_label(chunk, line, anchor):
        anchor_id, label, _ = anchor
        a, b = np.searchsorted(chunk.labels, [label, label + 1])
        for i in best(line[a:b], chunk.ids[a:b] != anchor_id, positives):
            yield anchor_id, int(chunk.ids[a + i]), int(line[a + i])

    def in_window(chunk, line, anchor):
        anchor_id, label, own = anchor
        # Ids of equal scores must come in order, so candidates are sorted by id first.
        other = (chunk.labels != label) & (chunk.ids != anchor_id)
        for positive in own:
            low, high = window(positive["score"], least_percent, most_percent)
            inside = np.flatnonzero(other & (line >= low) & (line <= high))
            if len(inside) > negatives:
                edge = np.partition(line[inside], len(inside) - negatives)[len(inside) - negatives]
                inside = inside[line[inside] >= edge]
            for i in inside[np.lexsort((chunk.ids[inside], -line[inside]))][:negatives]:
                yield anchor_id, positive["id"], positive["score"], int(chunk.ids[i]), int(line[i])

    def ranked(found: DataFrame, keys: list[str], score: str, partner: str, n: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), partner)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    asked = anchors.withColumn("positives", F.lit(None).cast("array<struct<id: bigint, score: bigint>>"))
    near = passed_by(rows, asked, chunks, width, greatest, scale, of_same_label, "anchor_id bigint, positive_id bigint, positive_score bigint")
    own = (ranked(near, ["anchor_id"], "positive_score", "positive_id", positives)
           .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
           .checkpoint())
    negative = passed_by(rows, anchors.join(own, "vec_id"), chunks, width, greatest, scale, in_window,
                         "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    return ranked(negative, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
