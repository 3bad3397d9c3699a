"""What the text operators share: reading documents and staging tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.session import scratch_path


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def texts(documents: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, with a NULL text read as an empty one."""
    return documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def staged(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once to a new Parquet folder of the shared scratch space and read it back.

    What follows then reads finished files: a lost executor costs no
    recomputation of the expensive part, and every later use sees the same rows.
    """
    path = scratch_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
