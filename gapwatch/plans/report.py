"""The audit report: ordering, rendering and the CSV sink."""

from __future__ import annotations

import os
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.functions.formatting import format_missing, format_season_label
from gapwatch.functions.parsing import parse_int
from gapwatch.operators.ranking import with_position
from gapwatch.schemas import REPORT_HEADER
from gapwatch.streaming.versioned import read_if_there

PUBLISHED = "number BIGINT, folder STRING"

# Report order: title, then the season's number, then its text; binary
# (code point) comparison, NULL titles first.
def report_order() -> list:
    return [
        F.col("title").asc_nulls_first(),
        parse_int("season").asc_nulls_first(),
        F.col("season").asc_nulls_first(),
    ]


def order_by_title(result: DataFrame) -> DataFrame:
    """Each audit row with its 1-based place in report order."""
    return with_position(result.select("title", "season"), report_order()).select("title", "season", "position")


def with_missing_text(result: DataFrame) -> DataFrame:
    return result.select("title", "season", format_missing("missing").alias("missing_text"))


def with_season_label(result: DataFrame) -> DataFrame:
    return result.select(
        "title", "season", format_season_label("season", "local_episodes", "aired_episodes").alias("label"),
    )


def report_rows(result: DataFrame) -> DataFrame:
    """The three text columns of the report, in report order."""
    return result.orderBy(*report_order()).select(
        F.col("title").alias(REPORT_HEADER[0]),
        format_season_label("season", "local_episodes", "aired_episodes").alias(REPORT_HEADER[1]),
        format_missing("missing").alias(REPORT_HEADER[2]),
    )


def csv_record(*fields) -> Column:
    """One CSV record: a field is quoted only if it holds a comma, a double quote or a line end."""
    def field(text):
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(text.isNull(), "").when(text.rlike('[,"\\r\\n]'), quoted).otherwise(text)

    return F.concat_ws(",", *map(field, fields))


def report_records(result: DataFrame) -> DataFrame:
    """``position, record``: the report's CSV records in order, the header first."""
    label = format_season_label("season", "local_episodes", "aired_episodes")
    rows = with_position(result, report_order()).select(
        (F.col("position") + 1).alias("position"), csv_record(F.col("title"), label, format_missing("missing")).alias("record"))
    header = result.sparkSession.range(1).select(F.lit(1).cast("bigint").alias("position"), csv_record(*map(F.lit, REPORT_HEADER)).alias("record"))
    return header.union(rows)


def write_report_csv(audit_result, path: str, *, single_file: bool = False) -> DataFrame:
    """Check rejects, then publish the report as CSV under ``path``; return its records.

    Each report gets a folder of its own below ``path``, and only a complete one
    becomes the current report, in one step (see :func:`current_report`).  So a run
    that is rejected or fails while writing leaves the earlier report as it was.
    Many tasks write the report in order: its parts, joined by name, are the
    file.  ``single_file`` gathers a small report into one part.
    """
    audit_result.ensure_no_rejects()
    records = report_records(audit_result.result)
    ordered = records.coalesce(1) if single_file else records.repartitionByRange("position")
    number = time.time_ns()
    folder = os.path.join(path, f"report-{number}")
    ordered.sortWithinPartitions("position").select("record").write.text(folder, lineSep="\r\n")
    published = records.sparkSession.createDataFrame([(number, folder)], PUBLISHED)
    published.coalesce(1).write.mode("append").parquet(os.path.join(path, "_published"))
    return records


def current_report(spark: SparkSession, path: str) -> str | None:
    """The folder with the parts of the newest complete report under ``path``, or None."""
    published = read_if_there(spark, os.path.join(path, "_published"), PUBLISHED)
    return None if published is None else published.agg(F.max_by("folder", "number")).first()[0]
