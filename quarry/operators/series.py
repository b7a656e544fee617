"""Trailing N-row means per key.

``trailing_mean`` computes, for every row, the mean of ``value`` over the row and the
``window - 1`` rows before it within its key, in ``order_by`` order (a short frame at a
key's start averages the rows present). The frame counts rows, not time, and never
crosses keys. Nulls are ignored by the mean; a NaN in the frame gives NaN.

A plain ``Window.partitionBy(key)`` sends each key to one task, so a key holding a large
share of all rows becomes a straggler. Keys with more than ``rows_per_bucket`` rows are
therefore range-partitioned on the key and the whole order, which cuts them by the
position of their rows, however unevenly these are spread in time. Each bucket receives
the last ``window - 1`` rows before it (from a small table of bucket tails), so frames
that straddle a bucket edge see the same rows as one unbroken window. All other keys are
one window each, dealt to as many tasks as keep these at about ``rows_per_bucket`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000


def ranged_buckets(df: DataFrame, key: Sequence[str], order_by: Sequence[str], buckets: int) -> DataFrame:
    """Add ``_b``: which of about ``buckets`` equal runs a row falls into, sorted by key and order."""
    ranged = df.repartitionByRange(buckets, *key, *order_by)
    # checkpointed, so that a recomputed task cannot deal its rows to other buckets
    return ranged.withColumn("_b", F.spark_partition_id()).checkpoint()


def _with_carried(rows: DataFrame, key: Sequence[str], order_by: Sequence[str], carry: int) -> DataFrame:
    """``rows`` and, marked ``_carry``, the ``carry`` rows of the same key that precede each bucket ``_b``."""
    last = Window.partitionBy(*key, "_b").orderBy(*[F.col(c).desc() for c in order_by])
    tails = rows.withColumn("_t", F.row_number().over(last)).where(F.col("_t") <= carry).drop("_t")
    tails = tails.withColumn("_g", F.row_number().over(Window.partitionBy(*key).orderBy(*order_by)))
    firsts = tails.groupBy(*key, "_b").agg(F.min("_g").alias("_first")).where(F.col("_first") > 1)
    wanted = firsts.select(*key, F.col("_b").alias("_to"), F.explode(
        F.sequence(F.greatest(F.lit(1), F.col("_first") - carry), F.col("_first") - 1)).alias("_g"))
    carried = tails.join(wanted, [*key, "_g"]).drop("_g", "_b").withColumnRenamed("_to", "_b")
    return rows.withColumn("_carry", F.lit(False)).unionByName(carried.withColumn("_carry", F.lit(True)))


def trailing_mean(df: DataFrame, key: Sequence[str], order_by: Sequence[str], value: str,
                  window: int, out: str = "moving_avg", rows_per_bucket: int | None = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``out``: the mean of ``value`` over the trailing ``window`` rows per key.

    ``order_by`` lists ascending column names and must be a total order within a key.
    ``rows_per_bucket=None`` uses one plain window per key.
    """
    if window < 1:
        raise ValueError("window must be at least 1")

    def mean(rows: DataFrame, *by: str) -> DataFrame:
        frame = Window.partitionBy(*by).orderBy(*order_by).rowsBetween(1 - window, 0)
        return rows.withColumn(out, F.avg(value).over(frame))

    if rows_per_bucket is None:
        return mean(df, *key)
    df = df.checkpoint()  # read more than once below, computed once

    def whole_keys(rows: DataFrame, n: int) -> DataFrame:
        # beyond the usual number of parts, more rows make more parts, not larger ones
        parts = -(-n // rows_per_bucket)
        usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return mean(rows.repartition(parts, *key) if parts > usual else rows, *key)

    n_rows = df.count()
    # at most one key for every rows_per_bucket rows
    large = df.groupBy(*key).agg(F.count("*").alias("_n")).where(F.col("_n") > rows_per_bucket).checkpoint()
    n_large = large.agg(F.sum("_n")).first()[0]
    if n_large is None:
        return whole_keys(df, n_rows)
    large = large.drop("_n")
    split = ranged_buckets(df.join(large, list(key), "left_semi"), key, order_by, -(-n_large // rows_per_bucket))
    split = mean(_with_carried(split, key, order_by, window - 1), *key, "_b").where("NOT _carry")
    rest = whole_keys(df.join(large, list(key), "left_anti"), n_rows - n_large)
    return rest.unionByName(split.select(*df.columns, out))
