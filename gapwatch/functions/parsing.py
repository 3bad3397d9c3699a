"""Parsing of the library's number texts and the catalog's air dates.

The library stores season, episode and series numbers as free text.  A text
is a number when, after trimming spaces and tabs, it is an optional sign and
one or more ASCII digits that fit the target type.  ``\\z`` anchors the end of
input: Java's ``$`` would also accept a trailing line break.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

NUMBER_PATTERN = r"^[ \t]*([+-]?[0-9]+)[ \t]*\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c) -> Column:
    """INT value of a number text, NULL when it is not one."""
    return F.regexp_extract(_col(c), NUMBER_PATTERN, 1).try_cast("int")


def parse_long(c) -> Column:
    """BIGINT value of a number text, NULL when it is not one."""
    return F.regexp_extract(_col(c), NUMBER_PATTERN, 1).try_cast("bigint")


def air_date(c, data_type=None) -> Column:
    """The air date as DATE: a real calendar date written yyyy-MM-dd, else NULL.

    Date and timestamp columns are taken as they are (truncated to the day).
    """
    col = _col(c)
    if isinstance(data_type, DateType):
        return col
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return col.cast("date")
    return F.when(col.rlike(DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def as_date_literal(as_of) -> Column:
    """A DATE literal from a ``date`` or an ISO text."""
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def has_aired(date_col: Column, as_of) -> Column:
    """True only for a known date strictly before ``as_of``; never NULL."""
    return F.coalesce(date_col < as_date_literal(as_of), F.lit(False))
