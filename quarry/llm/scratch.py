"""Intermediate tables, written once to the shared checkpoint folder and read back.

A written table cuts the lineage (a lost executor costs only the tasks it ran), has a
size that Spark knows when it plans the next join, and gives that join an exchange of its
own on each side, so that adaptive execution can split its skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.sources.stored import work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df``, computed once and kept as Parquet under the session's checkpoint folder."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
