"""Closing-price lines ``company,yyyy-MM-dd,price``.

Validity: after removing one trailing carriage return the line splits at every comma
into at least three pieces; the company is not empty (kept exactly, case-sensitive);
the date is zero-padded ``yyyy-MM-dd`` and real; the price, stripped of leading and
trailing characters at or below U+0020, is a decimal (optional sign, fraction,
exponent) or exactly ``NaN``. A thousands comma therefore leaves only the digits before
it. Failing lines keep the first reason in the order ``null``, ``too_few_fields``,
``empty_company``, ``bad_date``, ``bad_price``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.lines import computed_once

from quarry.functions import decimal_or_nan, drop_final_cr, iso_date, trim_control

CLOSE_COLUMNS = ("line_id", "landed_at", "company", "date", "price")
REJECT_COLUMNS = ("line_id", "path", "line_no", "line", "reason")


def parse_quote_lines(lines: DataFrame) -> DataFrame:
    """Add ``company``, ``date``, ``price`` and ``reason`` (null when valid)."""
    pieces = F.split(drop_final_cr(F.col("line")), ",", -1)
    parsed = lines.select(
        "line_id", "path", "line_no", "landed_at", "line", pieces.alias("_p")
    ).select(
        "line_id", "path", "line_no", "landed_at", "line",
        F.size("_p").alias("_n"),
        F.get("_p", 0).alias("company"),
        iso_date(F.get("_p", 1)).alias("date"),
        decimal_or_nan(trim_control(F.get("_p", 2))).alias("price"),
    )
    reason = (
        F.when(F.col("line").isNull(), "null")
        .when(F.col("_n") < 3, "too_few_fields")
        .when(F.col("company") == "", "empty_company")
        .when(F.col("date").isNull(), "bad_date")
        .when(F.col("price").isNull(), "bad_price")
    )
    return computed_once(parsed.withColumn("reason", reason).drop("_n"), ["company", "date", "price", "reason"])


def close_rows(lines: DataFrame) -> DataFrame:
    """Valid closes: ``line_id, landed_at, company, date, price``."""
    return parse_quote_lines(lines).where(F.col("reason").isNull()).select(*CLOSE_COLUMNS)


def quote_rejects(lines: DataFrame) -> DataFrame:
    """Invalid quote lines with their first failing reason."""
    return parse_quote_lines(lines).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
