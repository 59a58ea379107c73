"""Event-time parsing.

Event timestamps arrive as text. The accepted grammar is ISO-8601:
``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd``, optionally followed by ``T`` or a
space and ``HH:mm``, ``HH:mm:ss`` or ``HH:mm:ss.fraction``, optionally
followed by ``Z`` or an offset ``+HH:mm`` / ``-HH:mm``. Text without a zone
is a UTC reading. Anything else, including impossible calendar dates,
gives NULL and never an error.

Spark's own string-to-timestamp conversion is looser (it trims white space,
accepts one-digit months, zone names and bare times), so a pattern check
guards it. Both halves are built-in expressions and stay in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted timestamp text: date, optional time, optional Z or +-HH:mm offset.
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?)?)?$"
)

# Java's ``$`` also matches before a final line break; ``\z`` does not.
_WHOLE_TEXT = ISO_TIMESTAMP_PATTERN.removesuffix("$") + r"\z"

# A time given to the minute and followed by a zone, which Spark's parser
# only reads once seconds are spelled out.
_MINUTES_THEN_ZONE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}:[0-9]{2})\z"


def parse_event_time(text: Column) -> Column:
    """Timestamp text to an instant; NULL when it does not parse.

    Zone-less text is read in the session zone, which ``prepare_session``
    pins to UTC.
    """
    spelled = F.regexp_replace(text, _MINUTES_THEN_ZONE, "$1:00$2")
    return F.when(text.rlike(_WHOLE_TEXT), F.try_to_timestamp(spelled))


def shift_from_zone(ts: Column, source_tz: str) -> Column:
    """Read the instant's UTC wall clock as local time in ``source_tz``.

    With the default zone UTC nothing moves. The shift also applies to text
    that carried its own zone; the setting is meant for zone-less feeds.
    """
    if source_tz.upper() in ("UTC", "Z", "+00:00", "GMT"):
        return ts
    return F.to_utc_timestamp(ts, source_tz)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant (the session zone is UTC)."""
    return F.to_date(ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Signed difference of two instants in seconds, with microseconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
