"""Ordering, top-k and secondary sort.

Top-k queries are written as ``row_number``/``dense_rank`` windows filtered to the
first ``k``; Spark plans these with a partial ``WindowGroupLimit`` before the exchange,
so each map task ships at most ``k`` rows per group and a hot group never lands whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import BROADCAST_MAX_ROWS

# Largest k up to which Spark limits each group before it shuffles.
PUSHED_GROUP_LIMIT = 1000
# Bits of monotonically_increasing_id() that hold the row's index inside its partition.
_ROW_BITS = 33


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, *, rank_col: str = "rank",
          partition_by: Sequence[str | Column] = ()) -> DataFrame:
    """The first ``k`` rows by ``order_by`` (within each ``partition_by`` group).

    ``order_by`` must be a total order for a deterministic result. Adds ``rank_col``
    (1-based int).
    """
    if not partition_by:  # a bounded heap in each task, whatever k is
        df = df.orderBy(*order_by).limit(k)
    elif k > PUSHED_GROUP_LIMIT:  # first the best of each group in each input partition
        part = df.withColumn("_part", F.spark_partition_id())
        best = Window.partitionBy(*partition_by, "_part").orderBy(*order_by)
        df = part.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= k).drop("_part", "_place")
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k) \
        .withColumn(rank_col, F.col(rank_col).cast("int"))


def top_k_distinct(df: DataFrame, value: str, order: Column, representative: Sequence[str], k: int, *,
                   rank_col: str = "rank", partition_by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` first distinct values of ``value`` (ordered by ``order``), one row each.

    For each value the representative row is the least by ``representative`` columns.
    Values are reduced with a partial aggregate before any exchange, then ranked.
    """
    rep = F.min(F.struct(*[F.col(c) for c in representative])).alias("_rep")
    best = df.groupBy(*partition_by, value).agg(rep)
    ranked = top_k(best, [order], k, rank_col=rank_col, partition_by=partition_by)
    return ranked.select(*partition_by, rank_col, value, *[F.col(f"_rep.{c}").alias(c) for c in representative])


def secondary_sort(df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column],
                   num_partitions: int | None = None) -> DataFrame:
    """Order rows by group, then by ``order_by`` inside each group.

    The data is range-partitioned on the whole sort key, so one very large group is
    spread over several consecutive partitions instead of one task, and each partition is
    sorted locally. Reading the partitions in order gives every group in order.
    """
    keys = [F.col(g).asc() for g in group_by] + list(order_by)
    if num_partitions is None:
        return df.orderBy(*keys)
    return df.repartitionByRange(num_partitions, *keys).sortWithinPartitions(*keys)


def positions_in_sorted(sorted_df: DataFrame, group_by: Sequence[str], pos_col: str = "pos",
                        max_span_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Number the rows of a ``secondary_sort`` output 1, 2, ... within each group.

    Each row's index inside its partition comes from ``monotonically_increasing_id``.
    The tagged rows are checkpointed once (under ``spark.checkpoint.dir``) so that every
    later read sees the same partitions, then a small table of per-(partition, group)
    counts is prefix-summed into each partition's offset within its group and
    broadcast back after a size check (at most ``max_span_rows`` rows, one per
    partition and group it holds). No window runs over a whole group, so a hot group is
    numbered by all the tasks that hold it. The result is in sorted partition order, so
    it can be written directly as ordered part files; when the span table is too large
    to broadcast, the shuffled join is followed by a range repartition on
    ``(group, position)`` that restores that order.
    """
    tagged = sorted_df.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright("_mid", _ROW_BITS).alias("_part"),
        (F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))).alias("_idx"),
    ).drop("_mid").checkpoint(eager=True)
    spans = tagged.groupBy("_part", *group_by).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_idx").alias("_first")
    )
    before = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    spans = spans.checkpoint(eager=True)
    keys = ["_part", *group_by]
    small = spans.count() <= max_span_rows
    numbered = tagged.join(F.broadcast(spans) if small else spans, keys)
    numbered = numbered.withColumn(pos_col, F.col("_offset") + F.col("_idx") - F.col("_first") + 1) \
        .drop("_part", "_idx", "_first", "_offset")
    if small:
        return numbered
    # a shuffled join loses the sorted partition order; restore it on (group, position)
    order = [*[F.col(g).asc() for g in group_by], F.col(pos_col).asc()]
    return numbered.repartitionByRange(*order).sortWithinPartitions(*order)
