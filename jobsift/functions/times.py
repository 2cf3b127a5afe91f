"""Time parsing and rendering for landing, publication and load times.

All instants are UTC. Parsing never fails a job: text that is not a valid
time gives null (``try_`` functions, which also hold under ANSI mode).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 shapes accepted for publication dates: a calendar date, or a date
# and time with a Z or numeric offset and an optional fraction.
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}\z"
_ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})\z"

# Stored instants: a date, alone or with a time; a time without an offset is UTC.
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?\z"

# Render form of stored instants: microseconds and an explicit +00:00 offset.
UTC_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"

# Search recency windows: code -> seconds (past day, past week, past 30 days).
PUBLISHED_WINDOWS = {"r86400": 86400, "r604800": 604800, "r2592000": 2592000}
DEFAULT_WINDOW = "r2592000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: Column | str) -> Column:
    """ISO-8601 text (offset ``+00:00`` or ``Z``, fraction optional) to a timestamp; other text gives null.

    The shape is checked first because Spark also reads ``12:30`` as a time of today.
    """
    return F.when(_col(c).rlike(_ISO_INSTANT), F.try_to_timestamp(_col(c)))


def parse_published(c: Column | str) -> Column:
    """Publication text to an instant: a date is midnight UTC; other text gives null."""
    x = _col(c)
    return (
        F.when(x.rlike(_DATE_ONLY), F.try_to_timestamp(F.concat(x, F.lit("T00:00:00Z"))))
        .when(x.rlike(_ISO_WITH_OFFSET), F.try_to_timestamp(x))
    )


def render_utc(c: Column | str) -> Column:
    """Timestamp to ``yyyy-MM-ddTHH:mm:ss.SSSSSS+00:00`` text (session zone is UTC)."""
    return F.date_format(_col(c), UTC_TEXT_FORMAT)


def instant_literal(text: str) -> Column:
    """A fixed instant given as ISO text, e.g. ``2026-07-24T00:00:00Z``."""
    return F.to_timestamp(F.lit(text))


def window_seconds(code: str) -> int:
    """Seconds of a recency-window code; unknown codes are an error."""
    if code not in PUBLISHED_WINDOWS:
        raise ValueError(f"unknown published window {code!r}; expected one of {sorted(PUBLISHED_WINDOWS)}")
    return PUBLISHED_WINDOWS[code]


def window_seconds_col(code: Column | str) -> Column:
    """Column form of :func:`window_seconds`; unknown codes give null."""
    lookup = F.create_map(*[F.lit(x) for kv in PUBLISHED_WINDOWS.items() for x in kv])
    return F.try_element_at(lookup, _col(code))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(_col(ts))
