"""Ride record parsing: strict start/end times and decimal distances.

Ride times are wall-clock text such as ``05-18-2025 9:07``: two-digit month,
two-digit day, four-digit year, a space, an hour of one or two digits and a
two-digit minute. Anything else, including impossible dates, parses to NULL.
Parsing is time-zone free: the result is a ``TIMESTAMP_NTZ`` built from the
matched fields, so the session time zone never shifts a ride.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven raw CSV columns, in file order.
RIDE_COLUMNS = (
    "DATA_INICIO",
    "DATA_FIM",
    "CATEGORIA",
    "LOCAL_INICIO",
    "LOCAL_FIM",
    "DISTANCIA",
    "PROPOSITO",
)

RIDE_HEADER = ";".join(RIDE_COLUMNS)

_RIDE_TIME = r"^(\d{2})-(\d{2})-(\d{4}) (\d{1,2}):(\d{2})$"
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def parse_ride_time(c: Column) -> Column:
    """Parse ``MM-dd-yyyy H:mm`` into a TIMESTAMP_NTZ, NULL when it does not fit."""

    def part(i: int) -> Column:
        return F.regexp_extract(c, _RIDE_TIME, i).cast("int")

    ts = F.try_make_timestamp_ntz(part(3), part(1), part(2), part(4), part(5), F.lit(0))
    return F.when(c.rlike(_RIDE_TIME), ts)


def ride_day(ts: Column) -> Column:
    """Calendar day of a parsed ride time as ``yyyy-MM-dd`` text."""
    return F.date_format(ts, "yyyy-MM-dd")


def parse_distance(c: Column) -> Column:
    """Read a distance: optional sign, digits with a decimal point, optional exponent.

    Surrounding blanks are ignored. A decimal comma, ``n/a``, words such as
    ``NaN`` and NULL all give NULL; negative and very large values are kept.
    """
    trimmed = F.trim(c)
    return F.when(trimmed.rlike(_DECIMAL), trimmed.try_cast("double"))


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end`` (both TIMESTAMP_NTZ)."""
    return F.timestamp_diff("MINUTE", start, end)
