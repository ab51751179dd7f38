"""Parsing of claimed amounts and loss dates from sender text.

Malformed text never fails the job: the parsed value becomes null and a
separate ``*_malformed`` expression says why, so rows can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.config import AMOUNT_TYPE

# Optional sign, ASCII digits with at most one point (digits on at least one
# side), optional signed exponent.
AMOUNT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Four digits, dash, two digits, dash, two digits; the calendar check follows.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_FORMAT = "yyyy-MM-dd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_text(c: str | Column) -> Column:
    """Amount text with every comma removed, then surrounding spaces trimmed."""
    return F.trim(F.regexp_replace(_col(c), ",", ""))


def parse_amount(c: str | Column) -> Column:
    """decimal(18,2) rounded half away from zero, or null for empty/malformed text.

    More than 16 integer digits (after rounding) overflow decimal(18,2) and give null.
    """
    t = amount_text(c)
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(AMOUNT_TYPE))


def amount_malformed(c: str | Column) -> Column:
    """True when amount text is present, non-empty after cleaning, and does not parse."""
    t = amount_text(c)
    return F.when(_col(c).isNull() | (t == ""), F.lit(False)).otherwise(parse_amount(c).isNull())


def parse_date(c: str | Column) -> Column:
    """Strict yyyy-MM-dd real calendar date, else null (no trimming, no time part)."""
    s = _col(c)
    return F.when(s.rlike(DATE_PATTERN), F.try_to_date(s, DATE_FORMAT))


def date_malformed(c: str | Column) -> Column:
    """True when date text is present (empty text included) and is not a strict date."""
    s = _col(c)
    return F.when(s.isNull(), F.lit(False)).otherwise(parse_date(s).isNull())


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def year_month(d: str | Column) -> Column:
    """yyyy-MM text of a date (null stays null)."""
    return F.date_format(_col(d), "yyyy-MM")
