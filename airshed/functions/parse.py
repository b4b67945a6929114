"""Lenient parsing of feed text: AQI values and zone-less ISO times in UTC."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# An ISO date, optionally followed by a time of day.
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$"


def parse_aqi(text: Column) -> Column:
    """Integer part, toward zero, of a plain decimal number; anything else is null.

    ``'57.9'`` gives 57 and ``' 88'`` gives 88, while ``'-'``, ``''``, ``'1e2'``
    and words give null.  Out-of-range numbers give null instead of failing.
    """
    trimmed = F.trim(text)
    whole = F.regexp_replace(trimmed, r"\..*$", "")
    return F.when(trimmed.rlike(PLAIN_NUMBER),
                  F.when(whole.rlike("^[+-]?$"), 0).otherwise(whole.try_cast("int")))


def parse_iso_utc(text: Column) -> Column:
    """Zone-less ISO date-time text as a UTC timestamp; invalid text gives null.

    Impossible dates or times (``2026-02-30``, ``25:61``) give null.  The session
    time zone must be UTC (see :func:`airshed.session.pin_utc`).
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(ISO_DATE_TIME), trimmed.try_cast("timestamp"))


def hour_key(ts: Column) -> Column:
    """The UTC hour of a timestamp as text ``yyyy-MM-dd HH:00``."""
    return F.date_format(ts, "yyyy-MM-dd HH:00")
