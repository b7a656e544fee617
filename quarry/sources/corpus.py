"""Corpus cells: one sentence per delivered line, possibly holding line breaks.

A cell is cut at every line feed into *physical lines* (see
``quarry.functions.physical_lines``); tokens never pair across them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import physical_lines


def split_physical_lines(lines: DataFrame) -> DataFrame:
    """One row per physical line: ``line_id, path, line_no, sub_no, text``.

    Null cells give no row; an empty cell gives one empty row.
    """
    return lines.where(F.col("line").isNotNull()).select(
        "line_id", "path", "line_no",
        F.posexplode(physical_lines(F.col("line"))).alias("_pos", "text"),
    ).select("line_id", "path", "line_no", (F.col("_pos") + 1).cast("int").alias("sub_no"), "text")


def collection_of(path_col) -> F.Column:
    """The collection of a corpus path ``corpus/<collection>/<name>``: its second segment."""
    return F.get(F.split(path_col, "/", -1), 1)
