"""Text helpers for display names."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

CITY_PREFIX = "meridia-"


def short_name(station: Column, prefix: str = CITY_PREFIX) -> Column:
    """Station name with the first occurrence of the city prefix removed (case-sensitive)."""
    pos = F.instr(station, prefix)
    return F.when(pos == 0, station).otherwise(
        F.concat(F.substr(station, F.lit(1), pos - 1),
                 F.substr(station, pos + F.lit(len(prefix)))))
