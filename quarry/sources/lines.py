"""Readers for raw delivered lines.

A *line table* holds one row per delivered line: ``line_id`` (identity given at
landing), ``path`` (the file), ``line_no`` (1-based position in the file),
``landed_at`` (when the file landed) and ``line`` (the text without its final line
feed; may be null). Tables are read with this fixed positional schema, never inferred,
so a drifted file fails loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

LINE_TABLES = ("person_lines", "quote_lines", "corpus_lines", "friend_lists", "contact_lists")


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet line table with the fixed line schema."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_named_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read line table ``name`` from a folder of Parquet tables."""
    return read_line_table(spark, table_path(tables_dir, name))


def read_text_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read text files (a file, folder or glob) as a line table with exact line numbers.

    Lines are split at ``\\n`` only, so a carriage return before it stays in the line
    (the parsers drop one trailing carriage return). ``landed_at`` is the file's
    modification time. Files are read in parallel splits; each line's number comes from
    its index inside its split plus the line count of the file's earlier splits, taken
    from a small per-split count table (one row per split, broadcast after a size
    check). ``line_id`` numbers all lines in (path, line_no) order from 1. The scanned
    rows are checkpointed once under ``spark.checkpoint.dir`` so the numbering reads the
    same split contents twice.
    """
    from quarry.operators.joins import join_bounded

    scanned = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    ).checkpoint(eager=True)
    splits = scanned.groupBy("path", "_block", "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    in_file = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    overall = Window.orderBy("path", "_block").rowsBetween(Window.unboundedPreceding, -1)
    # one row per file split: its offset inside its file and among all lines
    splits = splits.select(
        "path", "_block", "_part", "_first",
        F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_file_off"),
        F.coalesce(F.sum("_n").over(overall), F.lit(0)).alias("_all_off"),
    )
    numbered = join_bounded(scanned, splits, ["path", "_block", "_part"])
    idx = F.col("_mid") - F.col("_first")
    return numbered.select(
        (F.col("_all_off") + idx + 1).alias("line_id"),
        "path",
        (F.col("_file_off") + idx + 1).cast("int").alias("line_no"),
        "landed_at",
        "line",
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan a text file, folder or glob: one row per line with the file it came from.

    Lines are split by Spark's text source (``\\n``, ``\\r\\n`` and ``\\r``), so large
    files are read in parallel splits. Rows carry ``path`` and ``line`` only; text
    splits do not expose a line number.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )


def computed_once(df: DataFrame, computed: list[str]) -> DataFrame:
    """The same rows, with the ``computed`` columns evaluated once per row.

    Catalyst pushes a later filter (such as ``reason IS NULL``) below the projection
    that defines its columns by substituting their expressions, so a parse made of
    splits and regular expressions would run again for the filter and for each column
    that uses it. Passing the computed values through a one-element ``inline``
    generator keeps them as they are: filters and projections above it read the
    generated columns instead of re-deriving them. The other columns pass through the
    generator untouched, so unused ones are still pruned from the scan.
    """
    keep = [c for c in df.columns if c not in computed]
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(c) for c in computed]))))
