"""Parsing of landed claim CSV files that arrive as raw text lines.

Lines are classified and split with JVM regular expressions, line by line, so
files of any size parse in parallel without a Python worker:

* line 1 of every file is the header and is skipped whatever it holds;
* empty and whitespace-only lines are skipped;
* other lines are split on commas outside double quotes (RFC 4180 quoting,
  doubled inner quotes); six fields make a claim row, any other count is
  quarantined as a short or long row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.config import CLAIM_TEXT_FIELDS, LANDING_HEADER
from ledgerspark.functions.parse import amount_malformed, date_malformed

# One CSV field: starts at the line start or after a comma; either a complete
# double-quoted field (followed by a comma or the line end) or unquoted text.
FIELD_PATTERN = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
BLANK_PATTERN = r"^\s*\z"
N_FIELDS = len(CLAIM_TEXT_FIELDS)

HEADER, BLANK, ACCEPTED, REJECTED = "header", "blank", "accepted", "rejected"


def strip_cr(c: str | Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Array of raw CSV fields of a line, quotes still on.

    Lines without a double quote (most of them) take a plain split on commas,
    which gives the same fields; only quoted lines run the tokenizing pattern.
    """
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(
        F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1)
    )


def unquote(field: Column) -> Column:
    """Field value: outer quotes removed and doubled quotes undone; empty gives null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))


def classify_lines(lines: DataFrame, names: tuple[str, ...] = CLAIM_TEXT_FIELDS) -> DataFrame:
    """Every landed line with its cleaned text, field count, kind and unquoted fields, ``names`` by position.

    Built in stages (text, then fields, then field values) so each costly
    expression is computed once per line rather than once per reference.
    """
    text = strip_cr("line_text").alias("text")
    staged = lines.select("file_name", "line_no", "line_text", "file_arrived_at", text)
    staged = staged.select("*", split_fields(F.col("text")).alias("fields"))
    n = F.size("fields")
    kind = (
        F.when(F.col("line_no") == 1, F.lit(HEADER))
        .when(F.col("text").rlike(BLANK_PATTERN), F.lit(BLANK))
        .when(n == len(names), F.lit(ACCEPTED))
        .otherwise(F.lit(REJECTED))
    )
    raw = [F.get(F.col("fields"), i).alias(f"_raw{i}") for i in range(len(names))]
    keep = ["file_name", "line_no", "line_text", "file_arrived_at", "text"]
    staged = staged.select(*keep, n.alias("n_fields"), kind.alias("kind"), *raw)
    values = [unquote(F.col(f"_raw{i}")).alias(name) for i, name in enumerate(names)]
    parsed = F.struct(F.col("n_fields"), F.col("kind"), *values)
    # A one-row generator: Spark never pushes later filters below it, so the
    # split and the classification are computed once per line, not re-inlined
    # into every filter that reads them.
    return staged.select(
        *keep, F.col("line_text").endswith("\r").alias("crlf"), F.inline(F.array(parsed))
    )


def claim_fields(classified: DataFrame) -> list[Column]:
    """The six claim text fields of an accepted line, bound by position."""
    return [F.col(name) for name in CLAIM_TEXT_FIELDS]


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Claim rows (text) of accepted lines, with file_name and line_no."""
    return classified.where(F.col("kind") == ACCEPTED).select("file_name", "line_no", *claim_fields(classified))


def rejection_reasons(classified: DataFrame) -> Column:
    """Sorted distinct reason codes of a non-header, non-blank line (empty when none)."""
    six = F.col("n_fields") == N_FIELDS
    codes = F.array(
        F.when(six & amount_malformed("claim_amount"), F.lit("bad_amount")),
        F.when(six & date_malformed("claim_date"), F.lit("bad_date")),
        F.when(F.col("n_fields") > N_FIELDS, F.lit("long_row")),
        F.when(F.col("n_fields") < N_FIELDS, F.lit("short_row")),
    )
    return F.array_compact(codes)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantine rows: lines with a wrong field count or a malformed amount or date."""
    data = classified.where(F.col("kind").isin(ACCEPTED, REJECTED))
    return (
        data.select("file_name", "line_no", "line_text", rejection_reasons(classified).alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def header_status(first_line: Column) -> Column:
    """'ok', 'bom', 'renamed' or 'missing' for the first line of a landed file."""
    six_fields = F.size(F.split(first_line, ",", -1)) == N_FIELDS
    return (
        F.when(first_line == LANDING_HEADER, F.lit("ok"))
        .when(first_line == F.concat(F.lit("\ufeff"), F.lit(LANDING_HEADER)), F.lit("bom"))
        .when(six_fields & ~first_line.rlike("[0-9]"), F.lit("renamed"))
        .otherwise(F.lit("missing"))
    )


def file_quality(classified: DataFrame) -> DataFrame:
    """Per file: all lines, skipped (header and blank), accepted, rejected, bad amount and bad date."""
    six = F.col("kind") == ACCEPTED
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("kind").isin(HEADER, BLANK)).alias("skipped"),
        F.count_if(six).alias("accepted"),
        F.count_if(F.col("kind") == REJECTED).alias("rejected_count"),
        F.count_if(six & amount_malformed("claim_amount")).alias("bad_amount"),
        F.count_if(six & date_malformed("claim_date")).alias("bad_date"),
    )
