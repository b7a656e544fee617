"""Time helpers that do not depend on the session time zone.

All timestamps in the tables are instants (wall-clock UTC). Calendar dates are taken in
UTC through epoch arithmetic, so a job gives the same days whatever
``spark.sql.session.timeZone`` a caller runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def epoch_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01T00:00:00Z."""
    return F.unix_micros(c)


def utc_date(c: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))
