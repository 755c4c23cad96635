"""Column expressions for typing extracted text and for time stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 UTC instants with an optional fraction of up to six digits and 'Z'.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$"
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"
# Stamp formats used in snapshot file names.
ARTICLE_STAMP_FORMAT = "MM-dd-yyyy_hh:mma"
RUN_STAMP_FORMAT = "yyyyMMdd"


def try_int(c: Column) -> Column:
    """Integer value of a text, or null when the text is not a whole number."""
    return c.try_cast("int")


def iso_utc(c: Column) -> Column:
    """Parse an ISO-8601 UTC instant such as 2024-06-19T02:36:00.414010Z."""
    return F.when(
        c.rlike(ISO_UTC_PATTERN), F.try_to_timestamp(c, F.lit(ISO_UTC_FORMAT))
    )


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, whatever the session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))


def utc_format(ts: Column, pattern: str) -> Column:
    return F.date_format(utc_wall_clock(ts), pattern)


def contains_text(c: Column, fragment: str) -> Column:
    return F.instr(c, fragment) > 0
