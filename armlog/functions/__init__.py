"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from armlog.functions.expressions import (
    day_of,
    elapsed_hours,
    epoch_micros,
    imputed_flag,
    nan_to_null,
    usable_value,
)
from armlog.functions.stats import chi_square_upper_tail

__all__ = [
    "chi_square_upper_tail",
    "day_of",
    "elapsed_hours",
    "epoch_micros",
    "imputed_flag",
    "nan_to_null",
    "usable_value",
]
