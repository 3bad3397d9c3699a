"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint has a bit for each bit of the shingles' 64-bit hashes, set where
over half of the hashes have it set.  Two documents are linked if their
fingerprints differ in at most ``radius`` bits.

All such pairs are found, for certain: bit i of a fingerprint is labelled with
a vector of ``radius + 1`` bits, and each non-zero vector v makes a table whose
mask keeps the bits whose label has an odd product with v.  The labels of at
most ``radius`` differing bits never span the whole space, so some v is
orthogonal to all of them: its mask hides every difference, and the pair shares
a bucket of that table.

Copies share one fingerprint and go through the search once.  A bucket that
still holds very many fingerprints is split by fixing more of its bits, in
``radius + 1`` ways of which one hides every difference, until the bits left
free bound its size.  Buckets give spanning links, never all pairs.

A text without words (or NULL) has the fingerprint zero and is linked like any
other.  Repeated rows are returned as often as they come.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.llm.common import read_documents, texts
from gapwatch.operators.components import connected_components
from gapwatch.session import checkpoint_dir

SEED = 42
BLOCK = 1 << 15
BUCKET_BITS = 11
BUCKET = 1 << BUCKET_BITS


def simhash(text: str, shingle_words: int) -> int:
    """The 64-bit fingerprint of a text's lower-cased word shingles."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), "<u8", n)
    set_bits = np.zeros(64, np.int64)
    for i in range(0, n, BLOCK):
        block = hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` of every document, the fingerprint as a signed BIGINT."""

    def hashed(batches):
        for batch in batches:
            values = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    rows = texts(documents)
    return rows.mapInArrow(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one hides any ``radius`` or fewer bits of 64."""
    vectors = range(1, 1 << (radius + 1))
    label = [vectors[i % len(vectors)] for i in range(64)]
    return [sum(1 << i for i in range(64) if (label[i] & v).bit_count() & 1) for v in vectors]


def finer_masks(mask: int, radius: int) -> list[int]:
    """``mask`` with more bits kept, in ``radius + 1`` ways; one of them still hides any ``radius`` free bits."""
    free = [i for i in range(64) if not mask >> i & 1]
    return [mask | sum(1 << i for i in free[k :: radius + 1]) for k in range(radius + 1)]


def spanning_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join all members of a bucket that are linked directly or through others."""
    near = np.bitwise_count(members[:, None] ^ members[None, :]) <= radius
    links, waiting = [], np.ones(len(members), bool)
    for root in range(len(members)):
        if not waiting[root]:
            continue
        waiting[root], reached = False, [root]
        while reached:
            found = near[reached].any(axis=0) & waiting
            waiting &= ~found
            reached = np.flatnonzero(found).tolist()
            links += [(root, x) for x in reached]
    return links


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` between the fingerprints of ``distinct``, enough to join all that lie within ``radius``."""

    def bucket_links(batches):
        for batch in batches:
            a, b = [], []
            for bucket in batch.column(0):
                members = np.sort(bucket.values.to_numpy()).view(np.uint64)
                for x, y in spanning_links(members, radius):
                    a.append(members[x])
                    b.append(members[y])
            yield pa.RecordBatch.from_arrays([pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)], ["a", "b"])

    def close(a: str, b: str) -> Column:
        return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= radius

    found = []
    rows = distinct.select("fingerprint", F.explode(F.array(*[F.lit(signed(m)) for m in covering_masks(radius)])).alias("mask"))
    while True:
        keyed = rows.select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint")
        sizes = (
            keyed.groupBy("mask", "key")
            .agg(F.count(F.lit(1)).alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
            .where("n > 1").checkpoint()
        )
        found.append(sizes.where((F.col("n") == 2) & close("a", "b")).select("a", "b"))
        several = keyed.join(sizes.where(F.col("n").between(3, BUCKET)).select("mask", "key"), ["mask", "key"])
        found.append(several.groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("members"))
                     .select("members").mapInArrow(bucket_links, "a bigint, b bigint"))
        large = sizes.where(F.col("n") > BUCKET)
        # Only masks that have a large bucket are refined: few, as no mask has many.
        masks = [r.mask & (1 << 64) - 1 for r in large.select("mask").distinct().collect()]
        if not masks:
            break
        finer = F.create_map(*[x for m in masks for x in (F.lit(signed(m)), F.array(*[F.lit(signed(f)) for f in finer_masks(m, radius)]))])
        rows = keyed.join(large.select("mask", "key"), ["mask", "key"]).select("fingerprint", F.explode(finer[F.col("mask")]).alias("mask")).checkpoint()
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links.distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that is reachable over links, the document's own included.
    """
    checkpoint_dir(documents.sparkSession)
    own = fingerprints(documents, shingle_words).checkpoint()
    groups = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    joined = connected_components(near_links(groups, radius)).withColumnRenamed("node", "fingerprint")
    roots = groups.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = roots.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = roots.join(smallest, "component").select("fingerprint", "component_id")
    return own.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One document of every near-duplicate class: the one with the smallest ``doc_id``, all columns as they were.

    Different texts may share a ``doc_id`` or have none, so a document is known by its id and its text's digest.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.md5(text.cast("binary")).alias("digest"))
    classes = near_duplicates(documents.select(key.alias("doc_id"), "text"), shingle_words, radius)
    chosen = classes.where("doc_id = component_id").groupBy(F.col("doc_id").alias("chosen")).agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    kept = documents.join(chosen, key == chosen.chosen, "left_semi")
    if chosen.where("rows > 1").isEmpty():
        return kept
    # Rows with the same id and text; one of them stays.
    named = kept.select(F.struct(*documents.columns).alias("document"), key.alias("key"))
    return named.dropDuplicates(["key"]).select("document.*")


def simhash_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document: four-word shingles, at most four differing bits."""
    return near_duplicates(read_documents(spark, tables_dir)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
