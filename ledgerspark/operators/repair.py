"""Repair of malformed amount and date texts, so that quarantined rows can be cleaned again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.parse import amount_malformed, date_malformed, parse_amount, parse_date
from ledgerspark.functions.text import trim_spaces

DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
YEAR_FIRST = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def repaired_amount(text: str) -> Column:
    """A malformed amount without its dollar signs and spaces, if that parses; any other text as it is."""
    plain = F.regexp_replace(text, "[$ ]", "")
    return F.when(amount_malformed(text) & parse_amount(plain).isNotNull(), plain).otherwise(F.col(text))


def repaired_date(text: str) -> Column:
    """A malformed date as yyyy-MM-dd, if it is a real date written day first or with short months and days; any other text as it is.

    Outer spaces and a time that starts with T are left out.
    """
    day = F.regexp_replace(trim_spaces(text), "(?s)T.*", "")

    def iso(pattern: str, year: int, month: int, of_month: int) -> Column:
        parts = [F.regexp_extract(day, pattern, year), *(F.lpad(F.regexp_extract(day, pattern, g), 2, "0") for g in (month, of_month))]
        return F.when(day.rlike(pattern), F.concat_ws("-", *parts))

    found = F.coalesce(iso(DAY_FIRST, 3, 2, 1), iso(YEAR_FIRST, 1, 2, 3))
    return F.when(date_malformed(text) & parse_date(found).isNotNull(), found).otherwise(F.col(text))


def repair_claims(raw: DataFrame) -> DataFrame:
    """Raw claim rows with their malformed amount and date texts repaired where possible."""
    return raw.withColumns({"claim_amount": repaired_amount("claim_amount"), "claim_date": repaired_date("claim_date")})
