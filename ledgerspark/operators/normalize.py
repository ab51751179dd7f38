"""Row-by-row normalisation of raw claims and policyholder extracts.

Each function is one ``select`` so Catalyst keeps it in a single generated
stage right after the scan; nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ledgerspark.config import CLEAN_CLAIMS_SCHEMA
from ledgerspark.functions.parse import parse_amount, parse_date
from ledgerspark.functions.text import normalize_region, trim_spaces


def _text_or_null(df: DataFrame, *candidates: str) -> Column:
    """First present column among ``candidates``, else a typed null string."""
    for name in candidates:
        if name in df.columns:
            return F.col(name)
    return F.lit(None).cast(StringType())


def normalized_claim_columns(df: DataFrame) -> list[Column]:
    """The clean claim columns computed from raw text fields.

    claim_priority comes from the sender's ``claim_urgency`` (or an existing
    ``claim_priority``); claim_type is carried if present, else null.
    """
    return [
        trim_spaces("claim_id").alias("claim_id"),
        trim_spaces("policyholder_id").alias("policyholder_id"),
        normalize_region("region").alias("region"),
        _text_or_null(df, "claim_type").alias("claim_type"),
        trim_spaces(_text_or_null(df, "claim_urgency", "claim_priority")).alias("claim_priority"),
        parse_amount("claim_amount").alias("claim_amount"),
        parse_date("claim_date").alias("claim_date"),
    ]


def normalize_claims(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One clean-typed row per raw claim row; ``keep`` lists lineage columns to carry first."""
    return df.select(*[F.col(c) for c in keep], *normalized_claim_columns(df))


def normalize_policyholders(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trim id and name, normalise region, drop rows whose cleaned id is null or empty."""
    pid = trim_spaces("policyholder_id")
    return df.select(
        *[F.col(c) for c in keep],
        pid.alias("policyholder_id"),
        trim_spaces("policyholder_name").alias("policyholder_name"),
        normalize_region("region").alias("region"),
    ).where(F.col("policyholder_id").isNotNull() & (F.col("policyholder_id") != ""))


def conform_schema(df: DataFrame, schema: StructType = CLEAN_CLAIMS_SCHEMA) -> DataFrame:
    """Exactly the contract columns in contract order and types.

    Present columns are converted to the contract type (amount and date text
    with the strict parsers, so malformed text becomes null rather than an
    error); absent ones are typed nulls; extra input columns are dropped.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src_type = df.schema[field.name].dataType
        if src_type == field.dataType:
            cols.append(F.col(field.name))
        elif isinstance(src_type, StringType) and field.name == "claim_amount":
            cols.append(parse_amount(field.name).alias(field.name))
        elif isinstance(src_type, StringType) and field.name == "claim_date":
            cols.append(parse_date(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)
