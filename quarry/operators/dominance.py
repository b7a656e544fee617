"""Counting who is ahead in two measures at once, without comparing all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.series import ranged_buckets

# distinct pairs of measures that are compared with each other in one task
ROWS_PER_RUN = 2_000


def ahead_in_both(rows: DataFrame, group: str, measure: str, count: str, rows_per_run: int = ROWS_PER_RUN) -> DataFrame:
    """``group, measure, count, ahead``: for each distinct triple, how many rows of the group are higher in both.

    Rows must not hold nulls or NaN. Ties in either measure do not count. Sorted by group and
    ``measure``, the distinct triples are cut into runs. Inside a run they are compared
    directly; all higher runs are summed up by ``count``, which is a whole number with few
    distinct values (numbers of orders that add up to M take at most sqrt(2 * M) values).
    """
    points = rows.groupBy(group, measure, count).agg(F.count("*").alias("_rows")).checkpoint()
    runs = ranged_buckets(points, [group], [measure], max(1, -(-points.count() // rows_per_run)))

    def compare(run: pd.DataFrame) -> pd.DataFrame:
        run = run.sort_values(measure)
        value, number, n = (run[c].to_numpy() for c in (measure, count, "_rows"))
        first_higher = np.searchsorted(value, value, side="right")
        ahead = np.array([n[k:][number[k:] > mine].sum() for k, mine in zip(first_higher, number)], np.int64)
        return run.assign(_inside=ahead)

    types = dict(runs.dtypes)
    inside = runs.groupBy(group, "_b").applyInPandas(compare, ", ".join(f"`{c}` {t}" for c, t in types.items()) + ", _inside long")

    # how many rows with each count stand in higher runs; every run of a group gets every count of the group
    held = runs.groupBy(group, "_b", count).agg(F.sum("_rows").alias("_n")).checkpoint()
    grid = held.select(group, "_b").distinct().join(held.select(group, count).distinct(), group)
    higher_runs = Window.partitionBy(group, count).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    higher_counts = Window.partitionBy(group, "_b").orderBy(F.desc(count)).rowsBetween(Window.unboundedPreceding, -1)
    above = grid.join(held, [group, "_b", count], "left").withColumn("_above", F.sum("_n").over(higher_runs)).withColumn(
        "_outside", F.sum("_above").over(higher_counts)).select(group, "_b", count, "_outside")
    return inside.join(above, [group, "_b", count]).select(group, measure, count, (F.col("_inside") + F.coalesce("_outside", F.lit(0))).alias("ahead"))
