"""Lenient parsing of order time text, and calendar keys taken from UTC wall-clock time.

A time value is valid when it *starts* with ``yyyy-M-d H:m:s`` (a 4-digit year, every
other field 1 or 2 digits, one space between date and time) and names a real date and
time. Anything after the seconds is ignored and no zone offset is applied, so
``2018-1-5 3:04:05`` and ``2018-01-05 03:04:05 -03`` both mean 2018-01-05 03:04:05.
Bare dates, a ``T`` separator, empty text, ``n/a`` and impossible dates become NULL;
the parse never raises, whatever the ANSI setting.

Parsed values are instants whose UTC wall clock equals the text, independent of the
session time zone: the extracted text gets an explicit ``+0000`` offset before parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading date-time prefix accepted by the cleaning rule.
LENIENT_PREFIX = r"^(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})"
# The canonical form: exactly 19 characters, every field zero-padded.
STRICT_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

_PATTERN = "yyyy-M-d H:m:s Z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_timestamp(c: str | Column) -> Column:
    """TIMESTAMP from text under the cleaning rule; NULL when the text does not qualify.

    A column that already is a TIMESTAMP passes through unchanged.
    """
    prefix = F.regexp_extract(_col(c).cast("string"), LENIENT_PREFIX, 1)
    parsed = F.try_to_timestamp(F.concat(prefix, F.lit(" +0000")), F.lit(_PATTERN))
    return F.when(F.typeof(_col(c)) == "timestamp", _col(c).try_cast("timestamp")).otherwise(parsed)


def is_strict_timestamp_text(c: str | Column) -> Column:
    """True when the text is exactly ``yyyy-MM-dd HH:mm:ss`` with two-digit fields."""
    return _col(c).rlike(STRICT_FORM)


def utc_wall_clock(ts: str | Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ (session zone independent)."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(utc_wall_clock(ts))


def utc_month(ts: str | Column) -> Column:
    """``yyyy-MM`` month of an instant in UTC."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM")
