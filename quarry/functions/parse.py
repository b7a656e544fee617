"""Strict value parsers. Each returns a typed column that is null when the text is not
exactly in the expected form, so callers can both keep the value and name the failure.

Spark's own casts are lenient (they trim spaces and accept ``34.0`` style input in some
modes), so every parser first checks the exact shape with a regular expression and only
then casts with ``try_cast`` / ``try_to_date``, which turn overflow and impossible
dates into null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
_DIGITS = r"^[0-9]+\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# optional sign, digits with an optional fraction or a fraction alone, optional exponent
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def signed_int32(c: Column) -> Column:
    """An optional ``+``/``-`` and ASCII digits that fit a 32-bit signed int, else null."""
    return F.when(c.rlike(_SIGNED_DIGITS), c.try_cast("int"))


def unsigned_int64(c: Column) -> Column:
    """ASCII digits only, fitting a signed 64-bit integer, else null."""
    return F.when(c.rlike(_DIGITS), c.try_cast("bigint"))


def iso_date(c: Column) -> Column:
    """A zero-padded ``yyyy-MM-dd`` text naming a real Gregorian date, else null."""
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def decimal_or_nan(c: Column) -> Column:
    """A plain or exponent-form decimal number, or exactly ``NaN``, as a double, else null."""
    return F.when(c.rlike(_DECIMAL) | (c == F.lit("NaN")), c.try_cast("double"))
