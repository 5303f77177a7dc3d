"""Event-time parsing.

Accepted text, after trimming spaces: ``YYYY-MM-DD``, then ``T`` or one space,
``HH:MM:SS``, an optional fraction and an optional ``Z`` or ``+HH:MM`` /
``-HH:MM`` offset. Offsets are converted to UTC and text without a zone is UTC.
Anything else, impossible dates included, gives null. The result is the UTC
wall-clock time as ``timestamp_ntz`` with microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?$"


def parse_event_time(text: Column) -> Column:
    """Parse event-time text to a UTC ``timestamp_ntz``; null when invalid.

    One pattern match gates the text; the zone is then cut off by position and
    the rest cast, so each row runs the regular expression once.
    """
    s = F.trim(text)
    n = F.length(s)
    has_z = s.endswith("Z")
    has_offset = ~has_z & F.substring(s, -6, 1).isin("+", "-") & (F.substring(s, -3, 1) == ":")
    body = F.when(has_z, F.substring(s, F.lit(1), n - 1)).when(has_offset, F.substring(s, F.lit(1), n - 6)).otherwise(s)
    local = body.try_cast("timestamp_ntz")
    sign = F.when(F.substring(s, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(
        has_offset, sign * (F.substring(s, -5, 2).cast("int") * 60 + F.substring(s, -2, 2).cast("int"))
    ).otherwise(F.lit(0))
    utc = local - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes, F.lit(0))
    return F.when(s.rlike(EVENT_TIME_PATTERN), utc)


def nan_to_null(c: Column) -> Column:
    """Floating-point NaN becomes null; other values pass through."""
    return F.when(~F.isnan(c), c)
