"""Column expressions shared by the operators: months, dates and trip predicates."""

from fareloom.functions.months import (
    file_month,
    month_bounds,
    month_end,
    month_keys,
    month_start,
    normalise_month,
    pickup_date,
    pickup_hour,
    pickup_month,
)
from fareloom.functions.predicates import (
    duration_minutes,
    finite_or_null,
    is_finite,
    is_valid_trip,
    nan_to_zero,
)

__all__ = [
    "duration_minutes", "file_month", "finite_or_null", "is_finite", "is_valid_trip",
    "month_bounds", "month_end", "month_keys", "month_start", "nan_to_zero",
    "normalise_month", "pickup_date", "pickup_hour", "pickup_month",
]
