"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it left, and its result is
written as Parquet before the next one reads it.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.llm.common import read_documents, staged
from gapwatch.llm.language_tagging import fit, keep_known_languages, training_runs
from gapwatch.llm.packing import pack_documents
from gapwatch.llm.personal_data import redact
from gapwatch.llm.quality_rules import keep_good
from gapwatch.llm.simhash_dedup import keep_one_of_each
from gapwatch.llm.subwords import default_tokenizer


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def keep_clear_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose words are in no clear language among those that the documents are labelled with."""
    return keep_known_languages(docs, fit(training_runs(docs, F.lit(True))))


def keep_distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return keep_one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and credentials in the texts."""
    return redact(docs).withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of the documents with their places in sequences of 1024 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("language", keep_clear_languages),
    ("near duplicates", keep_distinct_documents),
    ("personal data", redact_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"), compression="zstd")
    return docs
