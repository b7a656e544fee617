"""Audit of delivered files across all raw line tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.lines import LINE_TABLES, read_named_lines


def file_manifest(lines: DataFrame, source: str) -> DataFrame:
    """``source, path, landed_at, lines, null_lines, max_line_no`` for one line table."""
    return lines.groupBy("path").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line").isNull()).alias("null_lines"),
        F.max("line_no").alias("max_line_no"),
    ).select(F.lit(source).alias("source"), "path", "landed_at", "lines", "null_lines", "max_line_no")


def landing_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered file of every line table with its line counts and landing time."""
    parts = [file_manifest(read_named_lines(spark, tables_dir, t), t) for t in LINE_TABLES]
    return reduce(DataFrame.unionByName, parts)
