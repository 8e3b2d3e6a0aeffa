"""Strict parsing of raw strings into typed values.

Raw feeds deliver every value as text.  A value is typed only when its stripped
text has the exact declared shape; anything else is NULL (and a validation error
upstream), never a guess.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftline.functions.text import ColumnOrName, _col, is_blank, strip_ws

# ISO-8601 instants: a calendar date, 'T' or one space, a 24-hour clock time,
# an optional 1-6 digit fraction, and an optional 'Z' or +hh:mm / -hh:mm offset.
TIMESTAMP_SHAPE = (
    r"\A\d{4}-\d{2}-\d{2}[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})?\z"
)


def parse_timestamp(c: ColumnOrName) -> Column:
    """UTC instant of an ISO-8601 string; no zone means UTC; NULL when not a time.

    Zone-less text gets an explicit 'Z', so the result never depends on the session zone.
    The cast itself rejects impossible calendar dates such as 2026-02-30.
    """
    def instant(s: Column) -> Column:
        # Once the shape matched, a zone is present exactly when the text ends in 'Z' or has
        # its sign six characters from the end; the only space is the date-time separator.
        zoned = s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-")
        iso = F.concat(F.translate(s, " ", "T"), F.when(zoned, F.lit("")).otherwise(F.lit("Z")))
        return iso.try_cast("timestamp")

    raw, stripped = _col(c), strip_ws(c)
    # Nearly all times have the shape as they stand, and need no stripping.
    return F.when(raw.rlike(TIMESTAMP_SHAPE), instant(raw)).when(stripped.rlike(TIMESTAMP_SHAPE), instant(stripped))


EPOCH = "1970-01-01 00:00:00"


def event_time(c: ColumnOrName) -> Column:
    """parse_timestamp, except that a blank value maps to the epoch."""
    return F.when(is_blank(c), F.to_timestamp(F.lit(EPOCH))).otherwise(parse_timestamp(c))


def parse_long(c: ColumnOrName) -> Column:
    """Signed 64-bit integer from an optional sign and digits; NULL otherwise or on overflow."""
    s = strip_ws(c)
    # Only signs and digits (the cast then rejects misplaced signs and overflow).  Missing numbers are common, and
    # a rejected cast is slow, so that empty text isn't cast.
    return F.when((_col(c) != "") & (F.translate(s, "+-0123456789", "") == ""), s.try_cast("bigint"))


def parse_date(c: ColumnOrName) -> Column:
    """A real 'YYYY-MM-DD' calendar date; NULL otherwise."""
    s = strip_ws(c)
    shaped = (F.length(s) == 10) & (F.translate(s, "0123456789", "") == "--") & \
        (F.substring(s, 5, 1) == "-") & (F.substring(s, 8, 1) == "-")
    return F.when(shaped, s.try_cast("date"))


def parse_bool(c: ColumnOrName) -> Column:
    """'true' or 'false' after stripping; NULL otherwise."""
    s = strip_ws(c)
    return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))


PARSERS = {
    "bigint": parse_long,
    "date": parse_date,
    "timestamp": parse_timestamp,
    "boolean": parse_bool,
}


def typed(c: ColumnOrName, declared: str) -> Column:
    """The value of ``c`` as the Spark type ``declared`` (strings pass through)."""
    parser = PARSERS.get(declared)
    return _col(c) if parser is None else parser(c)
