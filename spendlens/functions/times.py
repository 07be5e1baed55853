"""ISO-8601 instants and local wall-clock dates and hours.

Only ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction and an optional ``Z`` or
``±HH:MM`` offset is accepted; text without an offset is read as UTC. The
result does not depend on the session time zone: an offset is always made
explicit before the cast, and the local date and hour are computed from epoch
seconds shifted by the zone's offset at that instant (daylight saving
included).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})\z"


def parse_instant(text: Column) -> Column:
    """The instant written in ``text`` as TIMESTAMP, or null for any other form."""
    explicit = F.when(text.rlike(_HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT), explicit.try_cast("timestamp"))


def _local_seconds(ts: Column, zone: str) -> Column:
    return F.unix_micros(F.from_utc_timestamp(ts, zone))


def local_date(ts: Column, zone: str) -> Column:
    """Wall-clock date of the instant ``ts`` in ``zone``."""
    days = F.floor(_local_seconds(ts, zone) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def local_hour(ts: Column, zone: str) -> Column:
    """Wall-clock hour (0..23) of the instant ``ts`` in ``zone``."""
    micros = F.pmod(_local_seconds(ts, zone), F.lit(86_400_000_000))
    return F.floor(micros / F.lit(3_600_000_000)).cast("int")


def month_text(d: Column) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(d, "yyyy-MM")


def year_text(d: Column) -> Column:
    """``yyyy`` of a date."""
    return F.lpad(F.year(d).cast("string"), 4, "0")
