"""Trade-feed operators.

Re-sent messages repeat a ``trade_id`` with identical columns. Deduplication is a
grouping on ``trade_id`` with a map-side partial aggregate, so even a message repeated
very many times is reduced inside each task before the exchange. Filters that are equal
on all copies (lateness, null prices) are applied before deduplicating to shrink it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import utc_date

TRADE_COLUMNS = ("trade_id", "ticker", "ts", "price", "qty", "venue", "received_at")


def distinct_trades(trades: DataFrame) -> DataFrame:
    """One row per ``trade_id`` with all columns as delivered."""
    return trades.dropDuplicates(["trade_id"]).select(*TRADE_COLUMNS)


def daily_bars(trades: DataFrame) -> DataFrame:
    """``ticker, day, open, high, low, close, trades, volume`` over distinct priced trades.

    Open and close are the first and last price by ``(ts, trade_id)``; ``day`` is the
    UTC date of ``ts``; volume ignores null quantities and is 0 when all are null.
    """
    priced = distinct_trades(trades.where(F.col("price").isNotNull()))
    at = F.struct("ts", "trade_id")
    return priced.groupBy("ticker", utc_date(F.col("ts")).alias("day")).agg(
        F.min_by("price", at).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", at).alias("close"),
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("volume"),
    )


def lag_seconds() -> F.Column:
    """Seconds from execution to receipt, with microsecond precision."""
    return (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
