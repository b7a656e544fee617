"""Queries over delivered daily-close lines (``quote_lines``): typed closes, quarantine,
moving averages, current prices per key, vendor conflicts and late deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import utc_date
from quarry.operators.joins import join_bounded
from quarry.operators.ordering import positions_in_sorted, secondary_sort
from quarry.operators.series import trailing_mean
from quarry.operators.trades import daily_bars
from quarry.sources.lines import read_named_lines, table_path
from quarry.sources.quotes import close_rows, parse_quote_lines, quote_rejects

LATE_AFTER_DAYS = 7


def closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return close_rows(read_named_lines(spark, tables_dir, "quote_lines"))


def closing_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid close lines as ``line_id, landed_at, company, date, price``."""
    return closes(spark, tables_dir)


def quote_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close lines that do not parse, with the first reason each fails."""
    return quote_rejects(read_named_lines(spark, tables_dir, "quote_lines"))


def moving_average_of_closes(rows: DataFrame, window: int) -> DataFrame:
    """Trailing ``window``-row mean price per company, by date then line_id."""
    avg = trailing_mean(rows, ["company"], ["date", "line_id"], "price", window)
    return avg.select("line_id", "company", "date", "price", "moving_avg")


def closing_price_moving_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-row trailing mean close for every valid close line."""
    return moving_average_of_closes(closes(spark, tables_dir), 2)


def closing_price_moving_average_20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty-row trailing mean close for every valid close line."""
    return moving_average_of_closes(closes(spark, tables_dir), 20)


def moving_average_of_days(rows: DataFrame, days: int) -> DataFrame:
    """Mean price per company over the ``days`` calendar days up to each close's date.

    Closes are summed per company and date first: the window then sees one row a day,
    however many closes a company has.
    """
    daily = rows.groupBy("company", "date").agg(F.sum("price").alias("_sum"), F.count("*").alias("_n"))
    frame = Window.partitionBy("company").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    daily = daily.select("company", "date", (F.sum("_sum").over(frame) / F.sum("_n").over(frame)).alias("moving_avg"))
    return rows.join(daily, ["company", "date"]).select("line_id", "company", "date", "price", "moving_avg")


def closing_price_moving_average_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing mean close over 30 calendar days, for series with gaps."""
    return moving_average_of_days(closes(spark, tables_dir), 30)


def vendor_coverage(lines: DataFrame) -> DataFrame:
    """``vendor, date, companies``: companies with a valid close from each vendor on each trading day.

    Vendors are the second part of a path; corrections are nobody's delivery. A vendor that
    delivered nothing for a day that another one covers has a row with 0.
    """
    vendor = F.get(F.split("path", "/"), 1)
    parsed = parse_quote_lines(lines).select(vendor.alias("vendor"), "company", "date", "reason").where("vendor != 'corrections'")
    covered = parsed.where("reason IS NULL").groupBy("vendor", "date").agg(F.count_distinct("company").alias("companies")).checkpoint()
    # the calendar is one short array, whatever the number of closes
    calendar = covered.agg(F.collect_set("date")).scalar()
    grid = parsed.select("vendor").distinct().select("vendor", F.explode(calendar).alias("date"))
    return grid.join(covered, ["vendor", "date"], "left").select("vendor", "date", F.coalesce("companies", F.lit(0)).alias("companies"))


def quote_vendor_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor and trading day, the companies with a valid close; 0 shows a missing delivery."""
    return vendor_coverage(read_named_lines(spark, tables_dir, "quote_lines"))


def current_closes(rows: DataFrame) -> DataFrame:
    """One row per ``(company, date)``: the latest landed line wins (then largest line_id)."""
    latest = F.struct("landed_at", "line_id")
    return rows.groupBy("company", "date").agg(
        F.max_by(F.struct("price", "line_id", "landed_at"), latest).alias("_w"),
        F.count(F.lit(1)).alias("versions"),
    ).select("company", "date", "_w.price", "_w.line_id", "_w.landed_at", "versions")


def latest_closing_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current price per company and date after all lines, with the number of versions.

    The one-pass form of the incremental upsert in ``quarry.plans.incremental``.
    """
    return current_closes(closes(spark, tables_dir))


def sound_prices(prices: DataFrame) -> DataFrame:
    """``company, date, price`` without prices that are not finite and above 0."""
    return prices.where("price > 0 AND price < DOUBLE('Infinity')").select("company", "date", "price")


def price_risk(prices: DataFrame) -> DataFrame:
    """``company, closes, total_return, volatility, max_drawdown`` over one price per company and date.

    Prices that are not finite and above 0 are left out. Volatility is the sample standard
    deviation of the returns from one price to the next, null with fewer than two returns;
    the drawdown is the deepest fall below the highest price so far.
    """
    good = sound_prices(prices)
    by_date = Window.partitionBy("company").orderBy("date")
    steps = good.select("company", "date", "price", (F.col("price") / F.lag("price").over(by_date) - 1).alias("_return"),
                        (1 - F.col("price") / F.max("price").over(by_date)).alias("_fall"))
    return steps.groupBy("company").agg(
        F.count("*").alias("closes"),
        (F.max_by("price", "date") / F.min_by("price", "date") - 1).alias("total_return"),
        F.when(F.count("_return") >= 2, F.stddev_samp("_return")).alias("volatility"),
        F.max("_fall").alias("max_drawdown"))


def company_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company: total return, volatility of returns and deepest fall of its current prices."""
    return price_risk(latest_closing_prices(spark, tables_dir))


def price_returns(prices: DataFrame) -> DataFrame:
    """``company, date, change``: each sound price over the same company's price before it, minus 1."""
    by_date = Window.partitionBy("company").orderBy("date")
    return sound_prices(prices).select("company", "date", (F.col("price") / F.lag("price").over(by_date) - 1).alias("change")).where(
        "change IS NOT NULL")


def market_returns(returns: DataFrame) -> DataFrame:
    """``date, market``: the median return of all companies, exact for any number of them.

    Returns are numbered in sorted order across range partitions, so no date has to fit into one task.
    """
    ordered = positions_in_sorted(secondary_sort(returns.select("date", "change"), ["date"], [F.col("change").asc()]), ["date"])
    counts = returns.groupBy("date").agg(F.count("*").alias("n"))
    middle = join_bounded(ordered, counts, "date").where("pos = (n + 1) DIV 2 OR pos = n DIV 2 + 1")
    return middle.groupBy("date").agg(F.avg("change").alias("market"))


def market_beta(returns: DataFrame, market: DataFrame) -> DataFrame:
    """``company, returns, beta, correlation``: how each company's returns move with the market's.

    Both figures are null with fewer than two returns or a market that stood still on their dates;
    the correlation also if the company's returns are all equal. ``F.corr`` would divide by zero
    for those: it is computed for every company, whatever condition stands around it.
    """
    moved, varied = F.min("market") < F.max("market"), F.min("change") < F.max("change")
    return join_bounded(returns, market, "date").groupBy("company").agg(
        F.count("*").alias("returns"),
        F.when(moved, F.try_divide(F.covar_pop("change", "market"), F.var_pop("market"))).alias("beta"),
        F.when(moved & varied, F.try_divide(
            F.covar_pop("change", "market"), F.stddev_pop("change") * F.stddev_pop("market"))).alias("correlation"))


def market_beta_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company: beta and correlation of its returns with the median return of the market."""
    returns = price_returns(latest_closing_prices(spark, tables_dir)).checkpoint()
    return market_beta(returns, market_returns(returns))


def compare_closes(bars: DataFrame, prices: DataFrame) -> DataFrame:
    """``ticker, day, trade_close, vendor_close, gap``: closes of daily bars beside the vendors' prices.

    A row for every day that either side has; what the other side lacks is null.
    """
    traded = bars.select("ticker", "day", F.col("close").alias("trade_close"))
    official = prices.select(F.col("company").alias("ticker"), F.col("date").alias("day"), F.col("price").alias("vendor_close"))
    return traded.join(official, ["ticker", "day"], "full").withColumn("gap", F.col("trade_close") - F.col("vendor_close"))


def close_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last trade of each ticker and day beside the official closing price."""
    trades = spark.read.parquet(table_path(tables_dir, "trades"))
    return compare_closes(daily_bars(trades), latest_closing_prices(spark, tables_dir))


def conflicting_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company-days with two or more different valid prices (NaN counts as one value)."""
    finite = F.when(~F.isnan("price"), F.col("price"))
    agg = closes(spark, tables_dir).groupBy("company", "date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("price").alias("prices"),
        F.min(finite).alias("min_price"),
        F.max(finite).alias("max_price"),
    )
    return agg.where(F.col("prices") >= 2)


def _with_originals(lines: DataFrame) -> DataFrame:
    """The lines of re-sent files (``resent``) and of their originals, under the ``path`` of the re-sent file."""
    is_resent = F.col("path").rlike(r"(?s)(^|/)resent/[^/]*\z")
    resent = lines.where(is_resent).select("path", "line", F.lit(True).alias("resent"))
    pairs = resent.select("path").distinct().withColumn("original", F.regexp_replace("path", r"(?s)(^|/)resent/([^/]*)\z", "$1$2"))
    original = lines.select(F.col("path").alias("original"), "line").join(pairs, "original")
    return resent.unionByName(original.select("path", "line", F.lit(False).alias("resent")))


def redelivery_differences(lines: DataFrame) -> DataFrame:
    """``path, line, original_lines, resent_lines``: how often each line stands in a re-sent file and in its original."""
    return _with_originals(lines).groupBy("path", "line").agg(
        F.count_if(~F.col("resent")).alias("original_lines"), F.count_if("resent").alias("resent_lines"))


def redelivery_audit(differences: DataFrame) -> DataFrame:
    """``path, original_lines, resent_lines, unchanged, removed, added`` for each re-sent file; repeats count."""
    unchanged = F.sum(F.least("original_lines", "resent_lines"))
    sums = differences.groupBy("path").agg(F.sum("original_lines").alias("original_lines"), F.sum("resent_lines").alias("resent_lines"),
                                           unchanged.alias("unchanged"))
    return sums.select("*", (F.col("original_lines") - F.col("unchanged")).alias("removed"), (F.col("resent_lines") - F.col("unchanged")).alias("added"))


def changed_lines(differences: DataFrame) -> DataFrame:
    """``path, change, line``: every line ``removed`` from or ``added`` to a re-sent file, repeats included."""
    more = F.col("resent_lines") - F.col("original_lines")
    return differences.where(more != 0).select("path", F.when(more > 0, "added").otherwise("removed").alias("change"), "line",
                                               F.explode(F.sequence(F.lit(1), F.abs(more))).alias("_n")).drop("_n")


def resent_delivery_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed between each delivered price file and the copy that its vendor sent again."""
    return redelivery_audit(redelivery_differences(read_named_lines(spark, tables_dir, "quote_lines")))


def late_close_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid closes that landed more than seven days after their trading date."""
    rows = closes(spark, tables_dir).withColumn(
        "lag_days", F.datediff(utc_date(F.col("landed_at")), F.col("date")).cast("int"))
    return rows.where(F.col("lag_days") > LATE_AFTER_DAYS).select("line_id", "company", "date", "landed_at", "lag_days")


def plain_decimal(c: F.Column) -> F.Column:
    """A double as the shortest decimal that reads back as the same value, ``NaN`` for NaN.

    Spark renders doubles from 1e7 (or below 1e-3) in exponent form; in the range
    [1e-4, 1e16) this writes them positionally instead (``9900000000.0``). Casting a
    double to decimal goes through its shortest round-trip digits, so no binary noise is
    introduced.
    """
    java = c.cast("string")
    positional = F.regexp_replace(c.cast("decimal(38,18)").cast("string"), r"0+\z", "")
    # the one exponent below 1e-3 in range; a decimal of 18 places would cut its digits
    small = F.regexp_replace(java, r"^(?<sign>-?)(?<first>\d)\.(?:0|(?<rest>\d+))E-4$", "${sign}0.000${first}${rest}")
    positional = F.when(positional.endswith("."), F.concat(positional, F.lit("0"))).otherwise(positional)
    in_range = (F.abs(c) >= F.lit(1e-4)) & (F.abs(c) < F.lit(1e16))
    return F.when(F.isnan(c), F.lit("NaN")).when(java.endswith("E-4"), small).when(java.contains("E") & in_range, positional).otherwise(java)


def price_text() -> F.Column:
    """``company,yyyy-MM-dd,price`` with the price in shortest round-trip decimal form."""
    return F.concat_ws(",", F.col("company"), F.date_format("date", "yyyy-MM-dd"), plain_decimal(F.col("price")))


def closes_by_company_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid close with its place in its company's date order and its text line."""
    ordered = secondary_sort(closes(spark, tables_dir), ["company"], [F.col("date").asc(), F.col("line_id").asc()])
    numbered = positions_in_sorted(ordered, ["company"])
    return numbered.select("line_id", "company", "pos", price_text().alias("text"))
