"""Queries over the trade feed (``trades``): deduplication, lateness, moving averages,
daily bars, rankings and approximate price quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import utc_date
from quarry.operators import trades as TR
from quarry.operators.ordering import top_k
from quarry.operators.series import trailing_mean
from quarry.operators.temporal import as_of_join
from quarry.plans.quotes import latest_closing_prices
from quarry.sources.lines import table_path

LATE_SECONDS = 60
TOP = 10
PRICE_QUANTILES = (0.5, 0.99)
QUANTILE_ACCURACY = 10_000


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "trades"))


def distinct_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trade_id, all columns as delivered."""
    return TR.distinct_trades(feed(spark, tables_dir))


def late_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trades received more than a minute after execution, with the lag."""
    t = feed(spark, tables_dir).withColumn("lag_seconds", TR.lag_seconds())
    late = t.where(F.col("lag_seconds") > LATE_SECONDS)
    return late.dropDuplicates(["trade_id"]).select("trade_id", "ticker", "ts", "received_at", "lag_seconds")


def trade_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-trade trailing mean price per ticker by execution time, then trade_id."""
    priced = TR.distinct_trades(feed(spark, tables_dir).where(F.col("price").isNotNull()))
    avg = trailing_mean(priced, ["ticker"], ["ts", "trade_id"], "price", 2)
    return avg.select("trade_id", "ticker", "ts", "price", "moving_avg")


def daily_trade_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily open, high, low, close, trade count and volume per ticker."""
    return TR.daily_bars(feed(spark, tables_dir))


def trade_close_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-day trailing mean of daily closing prices per ticker."""
    bars = TR.daily_bars(feed(spark, tables_dir))
    avg = trailing_mean(bars, ["ticker"], ["day"], "close", 2, rows_per_bucket=None)
    return avg.select("ticker", "day", "close", "moving_avg")


def most_traded_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten tickers with most distinct trades and their share of all trades."""
    per_ticker = feed(spark, tables_dir).groupBy("ticker").agg(F.count_distinct("trade_id").alias("trades"))
    total = per_ticker.agg(F.sum("trades")).scalar()
    ranked = top_k(per_ticker, [F.col("trades").desc(), F.col("ticker").asc()], TOP)
    return ranked.select("rank", "ticker", "trades", (F.col("trades") / total).alias("share"))


def largest_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten distinct trades with the largest price times quantity.

    Copies of a trade tie exactly, so a dense rank over raw rows keeps all copies of the
    top ten and nothing else; the partial window limit runs before any exchange and
    deduplication then touches only those rows.
    """
    t = feed(spark, tables_dir).where(F.col("price").isNotNull() & F.col("qty").isNotNull()) \
        .withColumn("notional", F.col("price") * F.col("qty"))
    w = Window.orderBy(F.col("notional").desc(), F.col("trade_id").asc())
    top = t.withColumn("_dr", F.dense_rank().over(w)).where(F.col("_dr") <= TOP).dropDuplicates(["trade_id"])
    return top.select(F.col("_dr").cast("int").alias("rank"), "trade_id", "ticker", "ts", "price", "qty", "notional")


def trade_price_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: distinct priced trades and approximate median and 99th percentile."""
    priced = feed(spark, tables_dir).where(F.col("price").isNotNull()).select("trade_id", "ticker", "price") \
        .dropDuplicates(["trade_id"])
    q = F.percentile_approx("price", list(PRICE_QUANTILES), QUANTILE_ACCURACY)
    agg = priced.groupBy("ticker").agg(F.count(F.lit(1)).alias("trades"), q.alias("_q"))
    return agg.select("ticker", "trades", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))


def trade_minute_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute VWAP bars per ticker over distinct trades received on time (batch form)."""
    from quarry.streaming.stateful import minute_bar_columns, on_time_minute_trades

    t = on_time_minute_trades(TR.distinct_trades(feed(spark, tables_dir)))
    return minute_bar_columns(t.groupBy("ticker", "window_start"))


def against_prior_close(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """``trade_id, ticker, ts, price, close_date, prior_close, change``: trades beside the last close before their day.

    ``prices`` has one current close per company and date; those that are not finite and
    above 0 are left out. A price in the wrong unit shows as a change near 99 or -0.99.
    """
    known = prices.where("price > 0 AND price < double('Infinity')").select(
        F.col("company").alias("ticker"), F.col("date").alias("day"), F.col("date").alias("close_date"), F.col("price").alias("prior_close"))
    rows = trades.select("trade_id", "ticker", "ts", "price", utc_date(F.col("ts")).alias("day"))
    return as_of_join(rows, known, "ticker", "day", ["close_date", "prior_close"]).drop("day").withColumn(
        "change", F.col("price") / F.col("prior_close") - 1)


def trade_prior_close_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct trade against the last official closing price before its day."""
    return against_prior_close(distinct_trades(spark, tables_dir), latest_closing_prices(spark, tables_dir))
