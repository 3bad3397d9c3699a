"""Token ids of whole documents as Parquet list columns, readable in parts.

One row holds one document: its id, where its tokens start, how many there are
and the ids themselves as a list.  Rows lie in ascending ``doc_id`` order
across the files.  Ids are dictionary encoded (a vocabulary of 50,000 fits the
dictionary page and takes 16 bits an id); ids that outgrow the dictionary and
the counts are delta encoded by the version 2 writer.  Row groups and pages are
kept small and carry page indexes, so that a reader who wants a few documents,
or only the counts, skips the rest.

NULL texts count as empty and give just the end id.  NULL ids of documents come
first.  Repeated rows are all written.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwatch.llm.common import read_documents, texts
from gapwatch.llm.subwords import default_tokenizer, encoder
from gapwatch.session import scratch_path

FILE_SCHEMA = "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, ids array<int>"
LAYOUT = {
    "compression": "zstd",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}
# A batch of output rows holds about so many tokens, or one document.
BATCH_TOKENS = 2_000_000


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Encode every text, append ``end_id`` and write the token files to ``path``."""

    def encode(batches):
        encode_text, end, part, start = encoder(tokenizer_path).encode, np.uint32(end_id).tobytes(), TaskContext.get().partitionId(), 0

        def batch(doc_ids, ids, start):
            lengths = np.fromiter((len(x) // 4 for x in ids), np.int64, len(ids))
            ends = np.cumsum(lengths)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                                             pa.array(np.frombuffer(b"".join(ids), "<i4")))
            columns = [pa.array(doc_ids, pa.int64()), pa.array(np.full(len(ids), part, np.int32)),
                       pa.array(start + ends - lengths), pa.array(lengths), lists]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "start_in_part", "n_tokens", "ids"]), start + int(ends[-1])

        for rows in batches:
            doc_ids, ids, size = [], [], 0
            for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1)):
                doc_ids.append(doc_id)
                ids.append(encode_text(text.as_py()) + end)
                size += len(ids[-1]) // 4
                if size >= BATCH_TOKENS:
                    out, start = batch(doc_ids, ids, start)
                    yield out
                    doc_ids, ids, size = [], [], 0
            if ids:
                out, start = batch(doc_ids, ids, start)
                yield out

    (texts(documents).withColumn("doc_id", F.col("doc_id").cast("bigint"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, FILE_SCHEMA)
     .write.options(**LAYOUT).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` among all tokens, ``n_tokens``, ``ids``.

    Columns that are not asked for are not read.
    """
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row for each file: a bound that the number of tasks sets.
    before = (
        rows.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
        .select("part", F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    )
    return rows.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def with_ids_crc32(rows: DataFrame) -> DataFrame:
    """Replace ``ids`` by the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def checksums(batches):
        for batch in batches:
            lists = batch.column(3)
            values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b].astype("<u4")) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.select("doc_id", "start", "n_tokens", "ids").mapInArrow(checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token files of all documents, read them back and sum up each document's ids."""
    import uuid

    path = scratch_path(spark, "llm", f"token-files-{uuid.uuid4().hex}")
    write_token_files(read_documents(spark, tables_dir), path, default_tokenizer())
    return with_ids_crc32(read_token_files(spark, path))
