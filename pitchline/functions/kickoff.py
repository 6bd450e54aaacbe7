"""Parsing of the kickoff text into a timestamp without time zone.

Accepted text is an ISO date ``yyyy-MM-dd``, optionally followed by a space or ``T`` and
``HH:mm``, ``HH:mm:ss`` or ``HH:mm:ss.fraction``, optionally followed by a zone suffix (``Z`` or
``+hh:mm`` / ``-hh:mm``), which is ignored. The date and time must exist on the calendar.
Anything else, the empty string and surrounding white space included, is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored at the very end of the text (\z), so a trailing line break is not accepted.
ISO_KICKOFF = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[ T]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?))?"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def _text(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_kickoff(text: str | Column) -> Column:
    """The local date-time the text names, or null when the text is null or not valid."""
    t = _text(text)
    date_part = F.regexp_extract(t, ISO_KICKOFF, 1)
    time_part = F.regexp_extract(t, ISO_KICKOFF, 2)
    local = F.concat_ws(
        " ", date_part, F.when(time_part == "", F.lit("00:00:00")).otherwise(time_part)
    )
    return F.when(t.rlike(ISO_KICKOFF), local.try_cast("timestamp_ntz"))


def kickoff_ok(text: str | Column, parsed: Column) -> Column:
    """True when the text is null or names a real date-time."""
    t = _text(text)
    return t.isNull() | parsed.isNotNull()
