"""Text parsing for symbol files and landed bar CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of white space separate symbols: space, tab, carriage return and the
# other ASCII white-space characters.
WHITESPACE_RUN = r"[ \t\r\n\f\u000B]+"

# Patterns are anchored with ``\z`` (true end of text): ``$`` would also accept a
# trailing line terminator.
# A decimal number with optional sign, fraction and exponent (``1.23E+05``).
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# A calendar date at the start of a field; any time part after it is ignored.
LEADING_DATE = r"^(\d{4}-\d{2}-\d{2})"

# The exact hourly-bar time form.
HOUR_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DATE_ONLY = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(line) -> Column:
    """Array of the non-empty white-space separated tokens of ``line``."""
    return F.filter(F.split(_col(line), WHITESPACE_RUN), lambda t: t != F.lit(""))


def strip_line_end(line) -> Column:
    """Drop one final carriage return, which belongs to the line end."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def is_blank(line) -> Column:
    """True for empty or white-space-only text."""
    return F.trim(_col(line), F.lit(" \t\r\n\f\u000b")) == F.lit("")


def parse_decimal(field) -> Column:
    """The field as a double when it is a decimal number, else NULL."""
    f = _col(field)
    return F.when(f.rlike(DECIMAL_NUMBER), f.try_cast("double"))


def parse_leading_date(field) -> Column:
    """The date a field starts with (``yyyy-MM-dd``, real calendar day), else NULL."""
    d = F.regexp_extract(_col(field), LEADING_DATE, 1)
    return F.when(d != "", d.try_cast("date"))


def parse_exact_date(field) -> Column:
    """The field as a date when it is exactly ``yyyy-MM-dd`` naming a real day, else NULL."""
    f = _col(field)
    return F.when(f.rlike(DATE_ONLY), f.try_cast("date"))


def parse_hour_time(field) -> Column:
    """The field as a wall-clock timestamp when it is exactly ``yyyy-MM-dd HH:mm:ss``, else NULL."""
    f = _col(field)
    return F.when(f.rlike(HOUR_TIME), f.try_cast("timestamp_ntz"))
