"""Derived gold attributes: business line, urgency, source system, display amount."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.config import (
    AMOUNT_TYPE,
    CLAIM_TYPE_PREFIXES,
    DEFAULT_CLAIM_TYPE,
    URGENT_THRESHOLD,
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_prefix(
    c: str | Column, mapping=CLAIM_TYPE_PREFIXES, default: str = DEFAULT_CLAIM_TYPE
) -> Column:
    """First matching case-sensitive prefix wins; a null id or no match gives ``default``."""
    c = _col(c)
    expr = None
    for prefix, label in mapping:
        cond = c.startswith(prefix)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def is_urgent(amount: str | Column, threshold: Decimal = URGENT_THRESHOLD) -> Column:
    """Strictly above the threshold (a null amount is not urgent)."""
    return F.coalesce(_col(amount) > F.lit(threshold), F.lit(False))


def priority_flag(amount: str | Column, threshold: Decimal = URGENT_THRESHOLD) -> Column:
    return F.when(is_urgent(amount, threshold), F.lit("Urgent")).otherwise(F.lit("Normal"))


def source_system_id(claim_id: str | Column) -> Column:
    """Text after the last '_' of the id, or the whole id when it has none."""
    return F.substring_index(_col(claim_id), "_", -1)


def currency_display(amount: str | Column) -> Column:
    """'$' + amount with comma thousands groups and two decimals ('$-5.00')."""
    return F.concat(F.lit("$"), F.format_number(_col(amount), 2))


def displayed_amount(display: str | Column) -> Column:
    """The amount that a ``currency_display`` text stands for."""
    return F.translate(_col(display), "$,", "").cast(AMOUNT_TYPE)
