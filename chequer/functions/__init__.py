"""Column expressions shared by the operators and data products."""

from chequer.functions.columns import (
    as_decimal3,
    coalesce_default,
    half_up_mean,
    is_blank,
    load_order,
    normalize_enum,
    strict_int,
    thousandths,
)

__all__ = [
    "as_decimal3",
    "coalesce_default",
    "half_up_mean",
    "is_blank",
    "load_order",
    "normalize_enum",
    "strict_int",
    "thousandths",
]
