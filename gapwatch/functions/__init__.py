"""Column expressions shared by the jobs; all run inside the JVM."""

from gapwatch.functions.parsing import air_date, has_aired, parse_int, parse_long
from gapwatch.functions.formatting import (
    expected_numbers,
    format_missing,
    format_season_label,
)

__all__ = [
    "air_date",
    "has_aired",
    "parse_int",
    "parse_long",
    "expected_numbers",
    "format_missing",
    "format_season_label",
]
