"""Person lines ``name,age,sex``.

Validity: after removing one trailing carriage return the line splits at every comma
into at least three pieces; piece 2 is an optional sign and ASCII digits fitting a
32-bit int; piece 3 is not empty. Nothing is trimmed or case-folded; extra pieces are
ignored. Failing lines keep the first reason that applies, in the order
``null``, ``too_few_fields``, ``bad_age``, ``empty_sex``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.lines import computed_once

from quarry.functions import drop_final_cr, signed_int32

PERSON_COLUMNS = ("line_id", "path", "name", "age", "sex")
REJECT_COLUMNS = ("line_id", "path", "line_no", "line", "reason")


def parse_person_lines(lines: DataFrame) -> DataFrame:
    """Add ``name``, ``age``, ``sex`` and ``reason`` (null when the line is valid)."""
    pieces = F.split(drop_final_cr(F.col("line")), ",", -1)
    parsed = lines.select(
        "line_id", "path", "line_no", "line",
        pieces.alias("_p"),
    ).select(
        "line_id", "path", "line_no", "line",
        F.size("_p").alias("_n"),
        F.get("_p", 0).alias("name"),
        F.get("_p", 1).alias("_age"),
        F.get("_p", 2).alias("sex"),
    ).withColumn("age", signed_int32(F.col("_age")))
    reason = (
        F.when(F.col("line").isNull(), "null")
        .when(F.col("_n") < 3, "too_few_fields")
        .when(F.col("age").isNull(), "bad_age")
        .when(F.col("sex") == "", "empty_sex")
    )
    return computed_once(parsed.withColumn("reason", reason).drop("_n", "_age"), ["name", "age", "sex", "reason"])


def person_rows(lines: DataFrame) -> DataFrame:
    """Valid person rows: ``line_id, path, name, age, sex``."""
    return parse_person_lines(lines).where(F.col("reason").isNull()).select(*PERSON_COLUMNS)


def person_rejects(lines: DataFrame) -> DataFrame:
    """Invalid person lines with their first failing reason."""
    return parse_person_lines(lines).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
