"""Streams that keep a stored table current: bigram counts, the ten oldest people,
per-ticker two-trade moving averages and one-minute trade bars.

Each micro-batch writes its own partition of the stored table (see
``quarry.sources.stored``), from the batch itself and, where results build on earlier
ones, from the partitions before it. A batch replayed after a stop therefore replaces what
it wrote with the same rows, and no row is lost or counted twice. The streams keep no
state of their own.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import bigrams as B
from quarry.operators.ordering import top_k
from quarry.operators.series import trailing_mean
from quarry.sources.corpus import split_physical_lines
from quarry.sources.people import person_rows
from quarry.sources.stored import newest, read_batches, write_batch
from quarry.streaming.sources import line_stream, trade_stream

# a trade is on time when it arrives within ten minutes after its minute ends
ON_TIME_MINUTES = 11

COUNTS = "w1 string, w2 string, n long"
PEOPLE = "line_id long, name string, age int, sex string"
AVERAGES = "trade_id long, ticker string, ts timestamp, price double, moving_avg double"
TRADES = "trade_id long, ticker string, window_start timestamp, price double, qty int, week long"
BARS = "ticker string, window_start timestamp, trades long, volume long, vwap double"
CLOCK = "received_at timestamp"


def _start(df: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None], available_now: bool) -> StreamingQuery:
    """Run ``write(batch, batch_id)`` for every micro-batch."""
    w = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_bigram_counts(spark: SparkSession, landing: str, store: str, checkpoint: str,
                        available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running bigram counts over all corpus lines landed so far, see ``stored_bigram_counts``.

    Each micro-batch counts its own lines and never rewrites the counts of earlier ones.
    """
    occ = B.bigram_occurrences(split_physical_lines(line_stream(spark, landing, max_files_per_trigger)))
    return _start(occ, checkpoint, lambda batch, number: write_batch(B.bigram_counts(batch), store, number), available_now)


def stored_bigram_counts(spark: SparkSession, store: str) -> DataFrame:
    """``w1, w2, n`` over everything the bigram-count stream has stored so far."""
    return B.add_counts(read_batches(spark, store, COUNTS))


def start_top_oldest(spark: SparkSession, landing: str, store: str, checkpoint: str, k: int = 10,
                     available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """The ``k`` oldest valid people of each micro-batch, from which ``stored_oldest`` takes those of all."""
    rows = person_rows(line_stream(spark, landing, max_files_per_trigger)).select("line_id", "name", "age", "sex")
    return _start(rows, checkpoint, lambda batch, number: write_batch(_oldest(batch, k).drop("rank"), store, number), available_now)


def _oldest(people: DataFrame, k: int) -> DataFrame:
    return top_k(people, [F.col("age").desc(), F.col("name").asc(), F.col("sex").asc(), F.col("line_id").asc()], k)


def stored_oldest(spark: SparkSession, store: str, k: int = 10) -> DataFrame:
    """``rank, line_id, name, age, sex`` of the ``k`` oldest so far; at most the ``k`` that the stream keeps."""
    return _oldest(read_batches(spark, store, PEOPLE).drop("batch"), k).select("rank", "line_id", "name", "age", "sex")


def changed_averages(stored: DataFrame, batch: DataFrame, window: int = 2) -> DataFrame:
    """The moving averages that newly received trades add or change.

    New trades are deduplicated against each other and the store. For every ticker
    touched, the rows from its earliest new trade on are recomputed, with the
    ``window - 1`` stored rows just before it as context, so a late trade takes its
    place by ``(ts, trade_id)`` and corrects the averages after it.
    """
    cols = ["trade_id", "ticker", "ts", "price"]
    new = batch.where(F.col("price").isNotNull()).dropDuplicates(["trade_id"]).select(*cols)
    new = new.join(stored.select("trade_id"), "trade_id", "left_anti").checkpoint()
    start = new.groupBy("ticker").agg(F.min(F.struct("ts", "trade_id")).alias("_s"))
    at = F.struct("ts", "trade_id")
    touched = stored.select(*cols).join(start, "ticker")
    redo = touched.where(at >= F.col("_s")).select(*cols)
    ctx_rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("ts").desc(), F.col("trade_id").desc()))
    ctx = touched.where(at < F.col("_s")).select(*cols).withColumn("_r", ctx_rank).where(F.col("_r") < window).drop("_r")
    frame = new.unionByName(redo).withColumn("_ctx", F.lit(False)).unionByName(ctx.withColumn("_ctx", F.lit(True)))
    return trailing_mean(frame, ["ticker"], ["ts", "trade_id"], "price", window).where(~F.col("_ctx")).select(*cols, "moving_avg")


def start_trade_moving_average(spark: SparkSession, landing: str, store: str, checkpoint: str,
                               available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Two-trade moving average per ticker, late and re-sent trades included, see ``stored_averages``."""
    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        write_batch(changed_averages(stored_averages(spark, store, up_to=number - 1), batch), store, number)

    return _start(trade_stream(spark, landing, max_files_per_trigger), checkpoint, write, available_now)


def stored_averages(spark: SparkSession, store: str, up_to: int | None = None) -> DataFrame:
    """``trade_id, ticker, ts, price, moving_avg`` of every priced trade received so far."""
    return newest(read_batches(spark, store, AVERAGES, up_to), ["trade_id"])


def on_time_minute_trades(trades: DataFrame) -> DataFrame:
    """Priced trades with quantity, tagged with ``window_start``, that arrived on time."""
    t = trades.where(F.col("price").isNotNull() & F.col("qty").isNotNull()) \
        .withColumn("window_start", F.date_trunc("minute", "ts"))
    return t.where(F.col("received_at") <= F.col("window_start") + F.expr(f"INTERVAL {ON_TIME_MINUTES} MINUTES"))


def minute_bar_columns(grouped) -> DataFrame:
    """``trades, volume, vwap`` aggregates for grouped on-time trades."""
    return grouped.agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("qty").cast("long").alias("volume"),
        F.sum(F.col("price") * F.col("qty")).alias("_pq"),
    ).withColumn("vwap", F.try_divide(F.col("_pq"), F.col("volume"))).drop("_pq")


def start_minute_bars(spark: SparkSession, landing: str, store: str, checkpoint: str,
                      available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """One-minute VWAP bars per ticker, trades over ten minutes late dropped, see ``stored_minute_bars``.

    Lateness is decided per trade from its own ``received_at``, so it never depends on batch
    boundaries or on the order in which files and rows arrive. The on-time trades are kept by
    the week of their bar: a batch reads back only the weeks that it adds to, drops re-sent
    copies there (they repeat the time of the trade), and stores the bars that it changed.
    """
    trades_path, bars_path, clock_path = (os.path.join(store, name) for name in ("trades", "bars", "clock"))

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        new = on_time_minute_trades(batch).withColumn("week", F.expr("unix_micros(window_start) DIV 604800000000"))
        new = new.select("trade_id", "ticker", "window_start", "price", "qty", "week").withColumn("batch", F.lit(number).cast("long"))
        new.hint("rebalance", "week").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "week", "batch").parquet(trades_path)
        kept = read_batches(spark, trades_path, TRADES, up_to=number)
        changed = kept.where(F.col("batch") == number).select("week", "ticker", "window_start").distinct()
        # the weeks of a batch are few: a filter on the partitions of the stored trades
        weeks = [r["week"] for r in changed.select("week").distinct().collect()]
        again = kept.where(F.col("week").isin(weeks)).join(changed, ["week", "ticker", "window_start"], "left_semi").dropDuplicates(["trade_id"])
        write_batch(minute_bar_columns(again.groupBy("ticker", "window_start")), bars_path, number)
        write_batch(batch.agg(F.max("received_at").alias("received_at")), clock_path, number)

    return _start(trade_stream(spark, landing, max_files_per_trigger), checkpoint, write, available_now)


def stored_minute_bars(spark: SparkSession, store: str, ended: bool = False) -> DataFrame:
    """``ticker, window_start, trades, volume, vwap`` of the bars that can no longer change.

    A bar is final once a trade received after its lateness limit has been read, or once the
    stream has ended for good (``ended``).
    """
    bars = newest(read_batches(spark, os.path.join(store, "bars"), BARS), ["ticker", "window_start"])
    if ended:
        return bars
    read_until = read_batches(spark, os.path.join(store, "clock"), CLOCK).agg(F.max("received_at")).scalar()
    return bars.where(F.col("window_start") + F.expr(f"INTERVAL {ON_TIME_MINUTES} MINUTES") < read_until)
