"""Scalar column expressions (all built-in Spark functions, codegen-friendly)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetstock import config


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def norm(col: Column | str) -> Column:
    """Case- and space-insensitive form of a name or code: ``lower(trim(x))``."""
    return F.lower(F.trim(_c(col)))


def blank_to_null(col: Column | str) -> Column:
    """Trimmed text, NULL when blank."""
    return F.nullif(F.trim(_c(col)), F.lit(""))


def is_blank(col: Column | str) -> Column:
    """True when NULL or only spaces."""
    return F.coalesce(F.trim(_c(col)) == F.lit(""), F.lit(True))


def not_null_or_zero(col: Column | str) -> Column:
    """A reference id that is present: neither NULL nor the 0 used for 'absent'."""
    return F.coalesce(_c(col) != F.lit(0), F.lit(False))


def leading_int(col: Column | str) -> Column:
    """Leading integer of trimmed text (``' 45 Days '`` -> 45); NULL when there is none."""
    digits = F.regexp_extract(F.trim(_c(col)), r"^([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def price_band(price: Column | str) -> Column:
    """Pricing category of a unit price: 3 up to 500, 2 below 1000, else 1."""
    p = _c(price)
    return F.when(p.isNull(), F.lit(None).cast("int")).when(p <= 500, 3).when(p < 1000, 2).otherwise(1)


def annuity_payment(principal: Column, months: Column, yearly_rate_pct: float = config.INSTALLMENT_YEARLY_RATE_PCT) -> Column:
    """Monthly payment of a fixed-rate loan, rounded half-up to cents.

    ``P * r / (1 - (1 + r) ** -n)`` with ``r = yearly_rate_pct / 1200``; with a
    zero rate the payment is ``P / n``.  NULL when principal or months is NULL.
    """
    p = principal.cast("double")
    n = months.cast("double")
    r = yearly_rate_pct / 1200.0
    if r == 0:
        raw = p / n
    else:
        raw = p * F.lit(r) / (F.lit(1.0) - F.pow(F.lit(1.0 + r), -n))
    return F.when(principal.isNotNull() & months.isNotNull() & (months > 0), F.round(raw, 2).cast("decimal(18,2)"))


def split_values(text: Column | str, sep: str = ",") -> Column:
    """Non-blank, trimmed tokens of a delimited list, in order (the separator is matched literally)."""
    tokens = F.split(_c(text), re.escape(sep))
    return F.filter(F.transform(tokens, lambda x: F.trim(x)), lambda x: x != "")
