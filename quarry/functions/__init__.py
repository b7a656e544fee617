"""Column expressions shared across the library."""

from quarry.functions.text import (
    WHITESPACE_CLASS,
    drop_final_cr,
    physical_lines,
    tokens,
    trim_control,
    trim_whitespace,
)
from quarry.functions.parse import decimal_or_nan, iso_date, signed_int32, unsigned_int64
from quarry.functions.time import utc_date, epoch_micros

__all__ = [
    "WHITESPACE_CLASS",
    "drop_final_cr",
    "physical_lines",
    "tokens",
    "trim_control",
    "trim_whitespace",
    "decimal_or_nan",
    "iso_date",
    "signed_int32",
    "unsigned_int64",
    "utc_date",
    "epoch_micros",
]
