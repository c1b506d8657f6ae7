"""Column expressions shared by every layer."""

from carlot.functions.expressions import (
    classify_discount,
    composite_text_key,
    day_limit,
    mean_of,
    minutes_before,
    modified_at,
    modified_since,
    money_cast,
    month_bucket,
    normalize_text,
    normalize_upper,
    ntz,
    null_default_abs_diff,
    percentage_change,
    safe_divide,
    safe_trim,
    standardize_type,
    surrogate_key,
)

__all__ = [
    "classify_discount", "composite_text_key", "day_limit", "mean_of",
    "minutes_before", "modified_at", "modified_since", "money_cast",
    "month_bucket", "normalize_text", "normalize_upper", "ntz", "null_default_abs_diff",
    "percentage_change", "safe_divide", "safe_trim", "standardize_type",
    "surrogate_key",
]
