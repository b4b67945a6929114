"""Column expressions shared by the operators: parsing, bands, rounding and text."""

from airshed.functions.bands import (aqi_category, display_band, forecast_category,
                                     traffic_status, uv_label)
from airshed.functions.parse import hour_key, parse_aqi, parse_iso_utc
from airshed.functions.rounding import half_even, half_up, whole

__all__ = ["aqi_category", "display_band", "forecast_category", "traffic_status", "uv_label",
           "hour_key", "parse_aqi", "parse_iso_utc", "half_even", "half_up", "whole"]
