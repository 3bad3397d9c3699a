"""A Spark data source over a SQLite library database in one file or several.

Each relation is split into key ranges (``partitionColumn`` between its
minimum and maximum, plus one partition for NULL keys), and every range is
read by its own task with the standard-library ``sqlite3`` module, so the
file must sit where every executor can read it.  Of a library in several files,
each with all relations, every file is read by its own task.  Files are opened
read-only through a ``mode=ro`` URI and never changed.  Only the requested
columns are selected.
"""

from __future__ import annotations

import json
import sqlite3
import sys
from urllib.parse import quote

from pyspark import cloudpickle

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from gapwatch import schemas
from gapwatch.sources.library import Library


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{quote(path)}?mode=ro", uri=True)


def _ident(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


class KeyRange(InputPartition):
    def __init__(self, path: str, lo: int | None = None, hi: int | None = None, nulls: bool = False):
        self.path, self.lo, self.hi, self.nulls = path, lo, hi, nulls


class SqliteReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.paths = json.loads(options["paths"])
        self.table = options["table"]
        self.key = options.get("partitionColumn")
        self.n = max(1, int(options.get("numPartitions", "8")))
        self.schema = schema

    def partitions(self):
        if len(self.paths) != 1:
            return [KeyRange(path) for path in self.paths]
        path = self.paths[0]
        con = _connect(path)
        try:
            if self.key is None:
                con.execute(f"SELECT 1 FROM {_ident(self.table)} LIMIT 1").fetchall()
                return [KeyRange(path)]
            lo, hi = con.execute(
                f"SELECT MIN({_ident(self.key)}), MAX({_ident(self.key)}) FROM {_ident(self.table)}"
            ).fetchone()
        finally:
            con.close()
        parts = [KeyRange(path, nulls=True)]
        if lo is not None:
            step = max(1, -(-(int(hi) - int(lo) + 1) // self.n))
            start = int(lo)
            while start <= int(hi):
                parts.append(KeyRange(path, start, start + step))
                start += step
        return parts

    def read(self, partition: KeyRange):
        cols = ", ".join(_ident(f.name) for f in self.schema.fields)
        sql = f"SELECT {cols} FROM {_ident(self.table)}"
        args: tuple = ()
        if partition.nulls:
            sql += f" WHERE {_ident(self.key)} IS NULL"
        elif partition.lo is not None:
            sql += f" WHERE {_ident(self.key)} >= ? AND {_ident(self.key)} < ?"
            args = (partition.lo, partition.hi)
        casts = []
        for f in self.schema.fields:
            if isinstance(f.dataType, StringType):
                casts.append(lambda v: v if v is None or isinstance(v, str) else str(v))
            elif isinstance(f.dataType, (LongType, IntegerType)):
                casts.append(lambda v: v if v is None else int(v))
            else:
                casts.append(lambda v: v)
        con = _connect(partition.path)
        try:
            for row in con.execute(sql, args):
                yield tuple(c(v) for c, v in zip(casts, row))
        finally:
            con.close()


class LibrarySqliteDataSource(DataSource):
    """``spark.read.format("library_sqlite")`` with options paths (a JSON list), table, partitionColumn, numPartitions."""

    @classmethod
    def name(cls):
        return "library_sqlite"

    def schema(self):
        raise ValueError("library_sqlite needs an explicit schema")

    def reader(self, schema: StructType):
        return SqliteReader(self.options, schema)


def read_sqlite_library(spark: SparkSession, path: str | list[str], num_partitions: int = 8) -> Library:
    """Read the three library relations from a SQLite file, or a list of them, that every executor can reach."""
    paths = json.dumps([path] if isinstance(path, str) else path)
    # Ship the reader classes to the Python workers by value, so executors
    # need no installed copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(LibrarySqliteDataSource)

    def read(table, schema, key):
        return (
            spark.read.format("library_sqlite").schema(schema)
            .option("paths", paths).option("table", table).option("partitionColumn", key)
            .option("numPartitions", str(num_partitions)).load()
        )

    return Library(
        tvshow=read("tvshow", schemas.TVSHOW, "idShow"),
        seasons=read("seasons", schemas.SEASONS, "idSeason"),
        episodeview=read("episodeview", schemas.EPISODEVIEW, "idSeason"),
    )
