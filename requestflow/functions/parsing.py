"""Lenient and strict parsing of the text fields a request arrives with.

Every parser first checks the text against a plain pattern and only then casts, so
that Spark's own casts (which also accept ``NaN``, ``1d``, date-only timestamps and
zone suffixes) cannot let odd input through. Text that does not parse becomes null.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from requestflow.schema import MAX_TEXT_LENGTH

# ASCII white space removed around values before parsing.
WHITESPACE = " \t\n\r\f\u000b"

# Whole number, optionally signed, optionally followed by a fraction of zeros only.
KEY_PATTERN = r"\A[+-]?[0-9]+(\.0+)?\z"
# Plain decimal: optional sign, digits, optionally '.' and at least one more digit; no exponent.
COORDINATE_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# ISO date and time with 'T' or a space, an optional 1-6 digit fraction and an optional 'Z'.
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing ASCII white space (Spark's ``trim`` only removes spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def parse_key(c: str | Column) -> Column:
    """Request key as bigint: ``12``, `` +12 `` and ``12.00`` parse; ``12.5``, ``SR-1`` and overflow do not."""
    text = strip_ws(c)
    # The pattern allows only a fraction of zeros, so the whole number is the part before '.'.
    return F.when(text.rlike(KEY_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint"))


def parse_coordinate(c: str | Column) -> Column:
    """Coordinate as double; ``NaN``, ``inf``, exponents, decimal commas and empty text become null."""
    text = strip_ws(c)
    return F.when(text.rlike(COORDINATE_PATTERN), text.try_cast("double"))


def parse_timestamp(c: str | Column, formats: Iterable[str] = ()) -> Column:
    """Wall-clock timestamp (TIMESTAMP_NTZ) from ISO text; a trailing ``Z`` is dropped without shifting.

    Impossible dates and times (month 13, 30 February, hour 24) are null. ``formats``
    adds opt-in datetime patterns, tried in order when the ISO form does not match.
    """
    text = strip_ws(c)
    # The pattern allows at most one trailing 'Z' and no leading one.
    parsed = F.when(text.rlike(TIMESTAMP_PATTERN), F.btrim(text, F.lit("Z")).try_cast("timestamp_ntz"))
    for fmt in formats:
        parsed = F.coalesce(parsed, F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz"))
    return parsed


def wall_clock(value) -> Column:
    """A TIMESTAMP_NTZ literal for a date, naive datetime or ISO text, independent of any time zone.

    ``F.lit`` of a Python datetime builds a zoned timestamp from the Python process's
    zone and converts it in the session's zone; going through ISO text avoids both.
    """
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def too_long(c: str | Column, max_length: int = MAX_TEXT_LENGTH) -> Column:
    """True when the text, without trailing spaces, has more than ``max_length`` code points."""
    return F.coalesce(F.length(F.rtrim(_col(c))) > max_length, F.lit(False))


def reject_reason(complaint_type: str | Column = "complaint_type",
                  descriptor: str | Column = "descriptor",
                  max_length: int = MAX_TEXT_LENGTH) -> Column:
    """Why the typed table would refuse a clean row, or null when it accepts it."""
    return (
        F.when(too_long(complaint_type, max_length), F.lit("complaint_type_too_long"))
        .when(too_long(descriptor, max_length), F.lit("descriptor_too_long"))
    )
