"""Writers for job outputs.

Every writer refuses to write into an existing location (Spark's ``errorifexists``
mode), so a rerun never silently mixes two outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> None:
    """Write a DataFrame as Parquet at ``path``; fails if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)


def tuple_line(*columns: str) -> Column:
    """The columns as ``(a,b,c)``: plain values, nothing quoted, escaped or trimmed, nulls empty."""
    values = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    return F.concat(F.lit("("), F.concat_ws(",", *values), F.lit(")"))


def write_tuples(df: DataFrame, path: str) -> None:
    """Write every row as one ``tuple_line`` of text into one folder; fails if ``path`` exists."""
    df.select(tuple_line(*df.columns).alias("text")).write.mode("errorifexists").text(path)


def write_text_by_group(df: DataFrame, path: str, group: str, text: str, order: list[str] | None = None) -> None:
    """Write ``text`` lines into one folder per value of ``group`` (``<group>=<value>/``).

    With ``order``, rows are sorted by it inside each task before writing; when ``df``
    comes from a range-partitioned sort (``quarry.operators.ordering.secondary_sort``),
    the part files of each folder, read in file-name order, hold the group's lines in
    that order. Fails if ``path`` exists.
    """
    out = df.select(group, text)
    if order:
        out = df.sortWithinPartitions(group, *order).select(group, text)
    out.write.mode("errorifexists").partitionBy(group).text(path)
