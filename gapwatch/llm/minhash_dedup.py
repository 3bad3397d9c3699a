"""Near-duplicate documents by an inverted join over the coordinates of MinHash signatures.

A document stands for its set of word shingles; two documents are linked if
their sets overlap by at least ``percent`` of their union.  Each coordinate of a
signature is equal in two documents with the probability of that overlap.

* Equal sets go through the search once.
* Each set is posted under the value of each of its first coordinates.
* Sets posted together count their equal coordinates.  Those that cannot reach the
  least number any more are skipped half way.  Pairs above it are kept as links
  that span each posting list, not as all pairs.
* How many coordinates are posted and how many must be equal follows from
  ``percent``: a pair right at it is missed with a probability under ``LOSS`` each.
* Linked sets come together once, with their texts, and are compared in full.
  Only links that this confirms count.

Posting lists and groups beyond a fixed size are cut into blocks, and every two
blocks meet in a task of their own, so that memory stays bounded whatever many
documents share.

A text without words (or NULL) has an empty set and is linked with nothing.
Repeated rows are returned as often as they come.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.llm.common import read_documents, staged, texts
from gapwatch.operators.components import connected_components

COORDINATES, LOSS = 64, 1e-8
POSTED, COMPARED = 4096, 1 << 21
BLOCK = 2048
_random = np.random.default_rng(64)
FACTORS = _random.integers(1 << 63, size=COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
TERMS = _random.integers(1 << 63, size=COORDINATES, dtype=np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)


def search_limits(percent: int) -> tuple[int, int]:
    """How many coordinates to post, and how many of all must be equal."""
    same = percent / 100
    posted = next((n for n in range(1, COORDINATES) if (1 - same) ** n < LOSS), COORDINATES)
    missed, least_equal = 0.0, 0
    while missed < LOSS and least_equal < COORDINATES:
        missed += comb(COORDINATES, least_equal) * same**least_equal * (1 - same) ** (COORDINATES - least_equal)
        least_equal += missed < LOSS
    return posted, max(1, least_equal)


def shingles(text: str, shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles; fewer words are one shingle."""
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(shingle_words, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = (total ^ total >> np.uint64(31)) * MIX + hashes[k : len(words) - size + 1 + k]
    return np.unique((total ^ total >> np.uint64(29)) * MIX)


def signature(own: np.ndarray) -> np.ndarray:
    """The least value of each coordinate over a set."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(own), BLOCK):
        np.minimum(least, (own[i : i + BLOCK, None] * FACTORS + TERMS).min(axis=0), out=least)
    return least >> np.uint64(32)


def described(documents: DataFrame, shingle_words: int, posted: int) -> DataFrame:
    """Per document: set size, digest of the set, places to post it, a byte of each coordinate, digest of the text."""

    place = np.arange(posted, dtype=np.uint64) << np.uint64(32)

    def describe(batches):
        for batch in batches:
            sets = [shingles(t.as_py(), shingle_words) for t in batch.column(1)]
            signatures = [signature(s) for s in sets]
            posts = [(place + s[:posted]).astype(np.int64) for s in signatures]
            lists = pa.ListArray.from_arrays(np.arange(0, posted * len(sets) + 1, posted, dtype=np.int32), np.concatenate([np.empty(0, np.int64), *posts]))
            columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                       pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                       lists, pa.array([s.astype(np.uint8).tobytes() for s in signatures], pa.binary()), batch.column(2)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "posts", "coordinates", "text_key"])

    rows = texts(documents).withColumn("text_key", F.md5(F.col("text").cast("binary")))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(describe, f"doc_id {kind}, n_shingles bigint, set_key binary, posts array<bigint>, coordinates binary, text_key string")


def spanning(n: int, linked) -> list[tuple[int, int]]:
    """Links that join all of ``n`` members that are linked directly or through others.

    ``linked(member, others)`` tells which of the others the member is linked with.
    """
    links, waiting = [], np.arange(n)
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            member = reached.pop()
            found = linked(member, waiting)
            links += [(member, x) for x in waiting[found]]
            reached += waiting[found].tolist()
            waiting = waiting[~found]
    return links


def links_of_lists(lists: DataFrame, links) -> DataFrame:
    """Unfold ``members`` lists to links ``a, b`` between set keys; ``links`` takes a list and gives places in it."""

    def unfolded(batches):
        for batch in batches:
            for members in batch.column(0):
                keys = members.values.field("set_key")
                found = np.array(links(members.values), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(found[:, k])) for k in (0, 1)], ["a", "b"])

    return lists.select("members").mapInArrow(unfolded, "a binary, b binary").distinct().checkpoint()


def in_blocks(rows: DataFrame, key: str, size: str, most: int, *columns: str) -> DataFrame:
    """``members`` lists of the rows of each ``key``; a list whose ``size`` exceeds ``most`` is cut, and every two blocks meet."""
    blocks = F.ceil(F.col(size) / most).cast("int")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("set_key"), blocks).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return rows.groupBy(key, F.least("own", "other"), F.greatest("own", "other")).agg(F.collect_list(F.struct("set_key", *columns)).alias("members"))


def candidate_links(sets: DataFrame, percent: int, least_equal: int) -> DataFrame:
    """Links between sets that share enough coordinates, enough to join all such sets."""

    def similar(members: pa.StructArray) -> list[tuple[int, int]]:
        own = np.frombuffer(b"".join(members.field("coordinates").to_pylist()), np.uint8).reshape(-1, COORDINATES)
        sizes = members.field("n_shingles").to_numpy()
        half = COORDINATES // 2

        def linked(member, others):
            fits = 100 * np.minimum(sizes[others], sizes[member]) >= percent * np.maximum(sizes[others], sizes[member])
            equal = np.zeros(len(others), np.int64)
            equal[fits] = np.count_nonzero(own[others[fits], :half] == own[member, :half], axis=1)
            hopeful = equal >= max(1, least_equal - half)
            equal[hopeful] += np.count_nonzero(own[others[hopeful], half:] == own[member, half:], axis=1)
            return equal >= least_equal

        return spanning(len(members), linked)

    posted = sets.select("set_key", "coordinates", "n_shingles", F.explode("posts").alias("post"))
    shared = posted.groupBy("post").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    return links_of_lists(in_blocks(posted.join(shared, "post"), "post", "sets", POSTED, "coordinates", "n_shingles"), similar)


def confirmed_links(documents: DataFrame, groups: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Links between sets of one group (``chosen, set_key, n_shingles, component``) that overlap by ``percent``.

    ``chosen`` names the row with the set's text by its id and digest, so that many copies of a text are not gathered by it.
    """

    def overlapping(members: pa.StructArray) -> list[tuple[int, int]]:
        sets = [shingles(t.as_py(), shingle_words) for t in members.field("text")]
        sizes = np.array([len(s) for s in sets])
        known, places = np.unique(np.concatenate(sets), return_inverse=True)
        own, marked = np.split(places, np.cumsum(sizes)[:-1]), np.zeros(len(known), bool)
        now = [None, None, None]

        def linked(member, others):
            # The others' shingles in a row are kept until many of the others are gone.
            if now[0] is None or 2 * len(others) < len(now[0]):
                now[:] = others, np.concatenate([own[i] for i in others]), np.cumsum(sizes[others]) - sizes[others]
            marked[own[member]] = True
            shared = np.add.reduceat(marked[now[1]], now[2], dtype=np.int64)[np.searchsorted(now[0], others)]
            marked[own[member]] = False
            return 100 * shared >= percent * (sizes[others] + sizes[member] - shared)

        return spanning(len(sets), linked)

    whole = groups.groupBy("component").agg(F.sum("n_shingles").alias("shingles"))
    wanted = groups.join(whole, "component")
    named = texts(documents).select("text", F.col("doc_id").alias("own_id"), F.md5(F.col("text").cast("binary")).alias("own_key"))
    chosen = F.col("own_id").eqNullSafe(F.col("chosen.doc_id")) & (F.col("own_key") == F.col("chosen.text_key"))
    rows = named.join(wanted, chosen).dropDuplicates(["set_key"])
    return links_of_lists(in_blocks(rows, "component", "shingles", COMPARED, "text"), overlapping)


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that is reachable over links, the document's own included.
    """
    posted, least_equal = search_limits(percent)
    own = staged(described(documents, shingle_words, posted), "minhash", compression="zstd")
    first = [F.first(c).alias(c) for c in ("n_shingles", "posts", "coordinates")]
    sets = own.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("rows"), F.min(F.struct("doc_id", "text_key")).alias("chosen"), *first)
    sets = staged(sets, "minhash-sets", compression="zstd")
    similar = connected_components(candidate_links(sets, percent, least_equal)).withColumnRenamed("node", "set_key")
    groups = sets.select("set_key", "chosen", "n_shingles").join(similar, "set_key")
    joined = connected_components(confirmed_links(documents, groups, percent, shingle_words)).withColumnRenamed("node", "set_key")
    several = sets.select("set_key", "first_id", "rows").join(joined, "set_key", "left").where("rows > 1 OR component IS NOT NULL")
    several = several.withColumn("component", F.coalesce("component", "set_key"))
    smallest = several.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = several.join(smallest, "component").select("set_key", "component_id")
    return own.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def minhash_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document: three-word shingles that overlap by at least 85 %."""
    classes = near_duplicates(read_documents(spark, tables_dir), shingle_words=3, percent=85)
    return classes.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
