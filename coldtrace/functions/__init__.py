"""Column-level helpers: null handling, flags, safe arithmetic and exact quantiles."""

from coldtrace.functions.columns import (
    as_flag,
    facility_key,
    modified_z,
    nan_to_null,
    safe_ratio,
    is_missing,
)
from coldtrace.functions.quantiles import exact_quantiles

__all__ = [
    "as_flag",
    "facility_key",
    "modified_z",
    "nan_to_null",
    "safe_ratio",
    "is_missing",
    "exact_quantiles",
]
