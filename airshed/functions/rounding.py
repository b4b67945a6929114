"""The three rounding rules the outputs use."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def half_even(value: Column, places: int) -> Column:
    """Round half to even (banker's rounding), as the scoring service does."""
    return F.bround(value, places)


def half_up(value: Column, places: int) -> Column:
    """Round halves away from zero to a fixed number of places (display values)."""
    return F.round(value, places)


def whole(value: Column) -> Column:
    """Whole-number display rounding ``floor(x + 0.5)``: -2.5 becomes -2."""
    return F.floor(value + F.lit(0.5))
