"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def join_bounded(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` to a side expected to be small, broadcasting it only when it is.

    ``small`` is materialised once with a reliable checkpoint (written under the
    session's ``spark.checkpoint.dir``), counted, and broadcast when it has at most
    ``max_rows`` rows. Beyond that the join stays a shuffled join, where adaptive
    execution can still split skewed partitions.
    """
    small = small.checkpoint(eager=True)
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
