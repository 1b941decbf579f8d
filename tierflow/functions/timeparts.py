"""UTC calendar parts of instants, independent of the session time zone.

``to_date`` and ``date_trunc`` on a TIMESTAMP follow the session time zone;
these helpers use epoch arithmetic instead so a job gives the same days and
hours whatever zone the session runs in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR)
    return F.timestamp_micros(micros.cast("long"))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, with fraction."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
