"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters gets a rolling hash; of every ``WINDOW``
neighbouring hashes the smallest is kept with its position, the rightmost one
on a tie.  Two texts that share a passage of ``GRAM + WINDOW - 1`` characters
therefore keep at least one common hash from it, at known places, while texts
that share less than ``GRAM`` characters share none.

A text shorter than ``GRAM`` characters has one hash, of the whole text; an
empty or NULL text has none.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.llm.common import read_documents, texts

# Both are powers of two: hashes and minima of a run are built from those of its halves.
GRAM, WINDOW = 16, 32
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xBF58476D1CE4E5B9)
POSITION_BITS = 32
POSITIONS = np.uint64((1 << POSITION_BITS) - 1)
BLOCK = 1 << 20


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """32-bit hashes of all runs of ``GRAM`` code points."""
    h, length = (codes.astype(np.uint64) + np.uint64(1)) * MIX, 1
    while length < GRAM and len(h) > length:
        h = h[:-length] * np.uint64(pow(BASE, length, 1 << 64)) + h[length:]
        length *= 2
    h ^= h >> np.uint64(29)
    return (h * MIX) >> np.uint64(POSITION_BITS)


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes of a text and their positions, in text order."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    if not len(codes):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    if len(codes) < GRAM:
        codes = np.concatenate([np.full(GRAM - len(codes), 0x110000, np.uint32), codes])
    kept, grams = [], len(codes) - GRAM + 1
    for first in range(0, max(1, grams - WINDOW + 1), BLOCK):
        h = gram_hashes(codes[first : first + BLOCK + WINDOW + GRAM - 2])
        # Smaller hashes come first; of equal ones the later position, as its complement is smaller.
        least, length = h << np.uint64(POSITION_BITS) | POSITIONS - np.arange(first, first + len(h), dtype=np.uint64), 1
        while length < WINDOW and len(least) > length:
            step = min(length, WINDOW - length)
            least = np.minimum(least[:-step], least[step:])
            length += step
        if len(h) < WINDOW:
            least = least.min(keepdims=True)
        kept.append(least[np.concatenate([[True], least[1:] != least[:-1]])])
    kept = np.concatenate(kept)
    positions = (POSITIONS - (kept & POSITIONS)).astype(np.int64)
    order = np.concatenate([[True], positions[1:] != positions[:-1]])
    return (kept >> np.uint64(POSITION_BITS))[order], positions[order]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of common hashes among all hashes of two fingerprints; 1 if both are empty."""
    a, b = np.unique(a), np.unique(b)
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if len(a) or len(b) else 1.0


def written(hashes: np.ndarray) -> str:
    """Hashes as text, eight hexadecimal digits each."""
    return hashes.astype(">u4").tobytes().hex()


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, hashes, positions``: what winnowing keeps of every document."""

    def kept(batches):
        for batch in batches:
            found = [winnow(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([h.astype(np.int64) for h, _ in found], pa.list_(pa.int64())),
                 pa.array([p for _, p in found], pa.list_(pa.int64()))], ["doc_id", "hashes", "positions"])

    rows = texts(documents)
    return rows.mapInArrow(kept, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, hashes array<bigint>, positions array<bigint>")


def with_next_document(documents: DataFrame) -> DataFrame:
    """Texts dealt into ranges of descending ``doc_id``, each range with the first text of the next.

    ``doc_id, text, copied``; rows are sorted in their range, copied ones last.
    After the last document comes the first.  Range limits come from a summary
    of the ids alone; one id per range goes to the driver.
    """
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = texts(documents).withColumn("doc_id", F.col("doc_id").cast("bigint"))
    steps = [i / ranges for i in range(1, ranges)] or [0.5]
    limits = np.array(sorted(set(rows.agg(F.percentile_approx("doc_id", steps, 10 * ranges).alias("p")).first().p or [])), np.int64)
    id_or_least = F.coalesce("doc_id", F.lit(-(1 << 63)))  # NULL ids come last

    def range_of(ids: np.ndarray) -> np.ndarray:
        return len(limits) - np.searchsorted(limits, ids, side="right")

    @F.pandas_udf("int")
    def own_range(ids: pd.Series) -> pd.Series:
        return pd.Series(range_of(ids.to_numpy()))

    firsts = {r.range: r.first for r in rows.groupBy(own_range(id_or_least).alias("range")).agg(F.max(id_or_least).alias("first")).collect()}
    filled = sorted(firsts)
    copies = {firsts[r]: before for r, before in zip(filled, filled[-1:] + filled[:-1])}

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        return pd.Series([[r, copies[i]] if i in copies else [r] for i, r in zip(ids.tolist(), range_of(ids.to_numpy()).tolist())])

    return (
        rows.select("doc_id", "text", F.posexplode(places(id_or_least)).alias("copied", "range"))
        .repartitionById(len(limits) + 1, F.col("range"))
        .sortWithinPartitions("copied", F.col("doc_id").desc_nulls_last(), "text")
        .select("doc_id", "text", "copied")
    )


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by the beginning of the following text."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def fingerprint_likeness(documents: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and the next document's are.

    ``positions`` says where in the document each hash of its fingerprint begins.
    """

    def compare(doc_id, text, hashes, positions, following, following_hashes):
        other = edited(text, following)
        changed = winnow(other)[0]
        return (doc_id, len(text), hashlib.sha256(other.encode()).hexdigest(), written(hashes), written(changed),
                likeness(hashes, changed), likeness(hashes, following_hashes), positions)

    def compared(batches):
        held = None
        for batch in batches:
            out = []
            for doc_id, text, copied in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                text = text.as_py()
                hashes, positions = winnow(text)
                if held:
                    out.append(compare(*held, text, hashes))
                held = None if copied else (doc_id, text, hashes, positions)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "positions"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.list_(pa.int64())]
    return with_next_document(documents).mapInArrow(
        compared, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, positions array<bigint>")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winnowed fingerprints of all documents and of their edited copies."""
    return fingerprint_likeness(read_documents(spark, tables_dir))
