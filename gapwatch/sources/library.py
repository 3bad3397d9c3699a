"""Readers of the media library's three relations.

Each reader returns a :class:`Library` of DataFrames with the declared
schemas from :mod:`gapwatch.schemas`; extra stored columns are never read.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch import schemas


@dataclass(frozen=True)
class Library:
    tvshow: DataFrame
    seasons: DataFrame
    episodeview: DataFrame


def _select(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet_library(spark: SparkSession, tables_dir: str, episodes=schemas.EPISODEVIEW) -> Library:
    """Read ``tvshow``, ``seasons`` and ``episodeview`` Parquet tables from a folder.

    ``episodes`` is the schema of the episode view: its files and play counts are
    only read on request.
    """
    def read(name, schema):
        return spark.read.schema(schema).parquet(os.path.join(tables_dir, f"{name}.parquet"))

    return Library(
        tvshow=read("tvshow", schemas.TVSHOW),
        seasons=read("seasons", schemas.SEASONS),
        episodeview=read("episodeview", episodes),
    )


def library_from_frames(tvshow: DataFrame, seasons: DataFrame, episodeview: DataFrame) -> Library:
    """Wrap existing DataFrames, keeping only the declared columns."""
    ep_fields = [f for f in schemas.EPISODEVIEW.fields if f.name in episodeview.columns]
    return Library(
        tvshow=_select(tvshow, schemas.TVSHOW),
        seasons=_select(seasons, schemas.SEASONS) if "season" in seasons.columns
        else seasons.select(F.col("idSeason").cast("bigint"), F.col("idShow").cast("bigint"),
                            F.lit(None).cast("int").alias("season")),
        episodeview=episodeview.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ep_fields]),
    )


def read_jdbc_library(
    spark: SparkSession,
    url: str,
    user: str | None = None,
    password: str | None = None,
    *,
    driver: str | None = None,
    num_partitions: int = 8,
    table_prefix: str = "",
) -> Library:
    """Read the library relations from a relational database over JDBC.

    Credentials travel as connection properties, never inside the URL, so they
    do not appear in plans or logs.  ``episodeview`` -- the only large relation
    -- is read in ``num_partitions`` parallel slices of ``idSeason``; the
    bounds come from one aggregate query the database answers itself.  Only
    the declared columns are selected, so the database ships nothing else.
    Reading never writes to the database.
    """
    props: dict[str, str] = {}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver

    def read(name, schema, partition_column=None):
        table = f"{table_prefix}{name}"
        if partition_column is None:
            df = spark.read.jdbc(url, table, properties=props)
        else:
            # The database answers with one row; the key column itself is not fetched.
            columns = spark.read.jdbc(url, table, properties=props).columns
            key = next(c for c in columns if c.lower() == partition_column.lower())
            quoted = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(key)
            query = f"(SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}) bounds"
            lo, hi = spark.read.jdbc(url, query, properties=props).first()
            if lo is None:
                df = spark.read.jdbc(url, table, properties=props)
            else:
                df = spark.read.jdbc(
                    url, table, column=key, lowerBound=int(lo),
                    upperBound=int(hi) + 1, numPartitions=num_partitions, properties=props,
                )
        return _select_ci(df, schema)

    return Library(
        tvshow=read("tvshow", schemas.TVSHOW, "idShow"),
        seasons=read("seasons", schemas.SEASONS, "idSeason"),
        episodeview=read("episodeview", schemas.EPISODEVIEW, "idSeason"),
    )


def _select_ci(df: DataFrame, schema) -> DataFrame:
    """Select declared columns by case-insensitive name (databases fold case)."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"library relation lacks columns {missing}")
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])
