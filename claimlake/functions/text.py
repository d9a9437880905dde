"""Column expressions over claim text: lookup keys, silver text, service times, payor codes.

Every function returns a JVM-side Column expression, so they stay inside whole-stage
code generation and can be applied to any table with the named columns.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space in the Unicode sense (Java's White_Space property),
# plus the four ASCII separator controls that Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Year-first clock text as stored in silver: seconds, then an optional fraction of 1-6 digits.
CLOCK_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
CLOCK_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
WHOLE_CLOCK_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
WHOLE_CLOCK_PATTERN = "yyyy-MM-dd HH:mm:ss"
DAY_FIRST_PATTERN = "dd-MM-yyyy HH:mm:ss"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space (not only ASCII spaces)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def lookup_key(c: str | Column, cleanup: str) -> Column:
    """The code-table key of a raw coded value.

    cleanup is 'strip', 'strip_upper' or 'none'. The raw value itself is never changed.
    """
    c = col_of(c)
    if cleanup == "strip":
        return strip(c)
    if cleanup == "strip_upper":
        return F.upper(strip(c))
    if cleanup == "none":
        return c
    raise ValueError(f"unknown clean-up rule {cleanup!r}")


def payor_prefix(card: str | Column) -> Column:
    """First four characters of the member card; '' when the card is NULL."""
    return F.coalesce(F.substring(col_of(card), 1, 4), F.lit(""))


def silver_text(c: str | Column) -> Column:
    """Render a typed landing value as silver text.

    Numbers become decimal text and timestamps `yyyy-MM-dd HH:mm:ss` with the fraction's
    digits but no trailing zeros (Spark's own timestamp text in a UTC session). NULL stays NULL.
    """
    return col_of(c).cast("string")


def parse_clock(c: str | Column) -> Column:
    """Year-first clock text (optional 1-6 digit fraction) as a timestamp; NULL if unreadable."""
    c = col_of(c)
    return F.when(c.rlike(CLOCK_TEXT), F.try_to_timestamp(c, F.lit(CLOCK_PATTERN)))


def parse_whole_clock(c: str | Column) -> Column:
    """Clock text of the exact form `yyyy-MM-dd HH:mm:ss` as a timestamp; NULL otherwise."""
    c = col_of(c)
    return F.when(c.rlike(WHOLE_CLOCK_TEXT), F.try_to_timestamp(c, F.lit(WHOLE_CLOCK_PATTERN)))


def day_first(ts: str | Column) -> Column:
    """A timestamp as day-first text; the fraction of a second is dropped, not rounded."""
    return F.date_format(col_of(ts), DAY_FIRST_PATTERN)


def service_time_error(c: str | Column) -> Column:
    """Why an item's service time cannot be exported, or NULL when it can."""
    c = col_of(c)
    return (
        F.when(c.isNull(), F.lit("missing service time"))
        .when(parse_clock(c).isNull(), F.lit("unreadable service time"))
    )


def has_fraction(c: str | Column) -> Column:
    return col_of(c).contains(".")


def utc(ts: datetime) -> datetime:
    """A clock value as a UTC instant; naive values are taken to be UTC already."""
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


def instant(ts: datetime) -> Column:
    """A literal timestamp column for a UTC clock value."""
    return F.lit(utc(ts)).cast("timestamp")


def from_micros(micros: int | None) -> datetime | None:
    """A collected epoch-microsecond value as a UTC datetime."""
    if micros is None:
        return None
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)
