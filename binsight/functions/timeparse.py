"""Parsing of ISO-8601 instants carried as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full ISO-8601 instant: date, 'T', time with optional seconds and fraction,
# and a mandatory zone designator (Z or +hh:mm / -hh:mm).
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})$"
)


def iso_instant(text: Column) -> Column:
    """Timestamp of an ISO-8601 instant string, honouring its offset.

    Anything else (null, empty, junk, impossible calendar values such as
    ``2026-02-30T25:61:00Z``) gives null instead of failing under ANSI mode.
    """
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text))


def event_time(timestamp_text: Column, fallback: Column) -> Column:
    """Device event time, or ``fallback`` (usually arrival time) when unreadable."""
    return F.coalesce(iso_instant(timestamp_text), fallback)


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours as a double, microsecond exact."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3.6e9)
