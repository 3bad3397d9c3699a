"""Rendering of the report columns and the expected-number ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def expected_numbers(aired) -> Column:
    """ARRAY<INT> 1..aired; empty for 0 (a bare ``sequence(1, 0)`` counts down)."""
    n = _col(aired).cast("int")
    return F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))


def format_missing(missing) -> Column:
    """'[3, 5]' style text of an integer array; '[]' when empty."""
    return F.concat(F.lit("["), F.array_join(_col(missing), ", "), F.lit("]"))


def format_season_label(season, local, aired) -> Column:
    """'<season as stored> (<local>/<aired>)'."""
    return F.concat(
        _col(season), F.lit(" ("), _col(local).cast("string"), F.lit("/"),
        _col(aired).cast("string"), F.lit(")"),
    )
