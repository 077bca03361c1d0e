"""Column expressions and small DataFrame helpers used across operators."""

from fleetstock.functions.columns import (
    blank_to_null,
    is_blank,
    leading_int,
    norm,
    not_null_or_zero,
    price_band,
    annuity_payment,
    split_values,
)
from fleetstock.functions.frames import allocate_ids, allocate_ids_sql, join_sparse, max_or_zero, number_rows, top1
from fleetstock.functions.calendar import business_days_between, business_hours_between, age_label

__all__ = [
    "blank_to_null",
    "is_blank",
    "leading_int",
    "norm",
    "not_null_or_zero",
    "price_band",
    "annuity_payment",
    "split_values",
    "allocate_ids",
    "allocate_ids_sql",
    "join_sparse",
    "max_or_zero",
    "number_rows",
    "top1",
    "business_days_between",
    "business_hours_between",
    "age_label",
]
