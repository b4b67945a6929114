"""Label bands.  Three different AQI scales exist and are kept apart.

Each band table lists (upper bound, label) pairs in ascending order; a value
belongs to the first band whose bound it does not exceed, so an edge value
belongs to the lower band.  A null value falls through every comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Health category of a reading: the US AQI breakpoints, with Hazardous above 300.
AQI_CATEGORY_BANDS = [(50, "Good"), (100, "Moderate"), (150, "Unhealthy for Sensitive Groups"),
                      (200, "Unhealthy"), (300, "Very Unhealthy")]
AQI_CATEGORY_TOP = "Hazardous"

# Category of the rule forecast: the same breakpoints, capped at Very Unhealthy.
FORECAST_BANDS = [(50, "Good"), (100, "Moderate"), (150, "Unhealthy for Sensitive Groups"),
                  (200, "Unhealthy")]
FORECAST_TOP = "Very Unhealthy"

# Dashboard display band: forecast scale with the third label shortened.
DISPLAY_BANDS = [(50, "Good"), (100, "Moderate"), (150, "Sensitive"), (200, "Unhealthy")]
DISPLAY_TOP = "Very Unhealthy"

# UV index labels (WHO scale).
UV_BANDS = [(2, "Low"), (5, "Moderate"), (7, "High"), (10, "Very High")]
UV_TOP = "Extreme"


def banded(value: Column, bands, top: str, null_label: str | None = None) -> Column:
    """``when`` chain over ascending upper bounds; null input gives ``null_label``."""
    expr = F.when(value.isNull(), F.lit(null_label))
    for bound, label in bands:
        expr = expr.when(value <= bound, F.lit(label))
    return expr.otherwise(F.lit(top))


def aqi_category(value: Column) -> Column:
    return banded(value, AQI_CATEGORY_BANDS, AQI_CATEGORY_TOP)


def forecast_category(value: Column) -> Column:
    return banded(value, FORECAST_BANDS, FORECAST_TOP)


def display_band(value: Column) -> Column:
    return banded(value, DISPLAY_BANDS, DISPLAY_TOP)


def uv_label(value: Column) -> Column:
    return banded(value, UV_BANDS, UV_TOP)


def traffic_status(congestion: Column) -> Column:
    """Heavy from 60 %, Moderate from 30 %, else Light; null congestion is Light."""
    return (F.when(congestion >= 60, F.lit("Heavy"))
            .when(congestion >= 30, F.lit("Moderate"))
            .otherwise(F.lit("Light")))
