import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.series import trailing_mean
from quarry.plans.quotes import market_beta, market_returns, moving_average_of_closes, plain_decimal
from quarry.sources.quotes import close_rows, quote_rejects
from tests.helpers import collect, line_table

# the sample price series: company, date, price
STOCKS = [
    "AAPL,2013-10-03,483.41", "AAPL,2013-10-04,483.03", "AAPL,2013-10-07,487.75", "AAPL,2013-10-08,480.94",
    "AAPL,2013-10-09,486.59", "GOOG,2004-11-02,194.87", "GOOG,2004-11-03,191.67", "GOOG,2004-11-04,184.70",
    "GOOG,2013-07-17,918.55", "GOOG,2013-07-18,910.68", "GOOG,2013-07-19,896.60", "IBM,2013-09-25,189.47",
    "IBM,2013-09-26,190.22", "IBM,2013-09-27,186.92", "IBM,2013-09-30,185.18",
]
EXPECTED = [483.41, 483.22, 485.39, 484.345, 483.765, 194.87, 193.27, 188.185, 551.625, 914.615, 903.64,
            189.47, 189.845, 188.57, 186.05]


def test_moving_average_resets_per_company_and_counts_rows(spark):
    shuffled = STOCKS[:]
    random.Random(7).shuffle(shuffled)
    avg = moving_average_of_closes(close_rows(line_table(spark, shuffled)), 2)
    got = [round(r.moving_avg, 6) for r in avg.orderBy("company", "date").collect()]
    assert got == EXPECTED


def test_same_date_twice_gives_two_rows_and_nan_spoils_its_frames(spark):
    rows = close_rows(line_table(spark, ["X,2020-01-01,1", "X,2020-01-01,2", "Y,2020-01-01,1",
                                         "Y,2020-01-02,NaN", "Y,2020-01-03,3", "Y,2020-01-06,5"]))
    avg = moving_average_of_closes(rows, 2)
    got = [(r.company, r.moving_avg) for r in avg.orderBy("company", "date", "line_id").collect()]
    assert got[:2] == [("X", 1.0), ("X", 1.5)]
    y = [v for c, v in got if c == "Y"]
    assert y[0] == 1.0 and y[1] != y[1] and y[2] != y[2] and y[3] == 4.0


def test_quote_validity_rules(spark):
    lines = ["AB,2013-02-03,1.5", "AB,2013-02-30,1", "AB,2013-2-3,1", "AB,02/03/2013,1", "ab,2013-02-04, 7 ",
             "AB,2013-02-05,1,234.50", "AB,2013-02-06,n/a", "AB,2013-02-07,NaN", "AB,2013-02-08,9.9e+2",
             "AB,2013-02-09,-3", "AB,2013-02-10,", ",2013-02-11,1", "AB 2013-02-12 1", None,
             "company,date,price", "AB,2013-02-13,.5\r", "AB,2013-02-14,+1e-2,vol"]
    rows = line_table(spark, lines)
    good = collect(close_rows(rows), "line_id", "company", "price")
    assert [(i, c) for i, c, _ in good] == [(1, "AB"), (5, "ab"), (6, "AB"), (8, "AB"), (9, "AB"), (10, "AB"),
                                           (16, "AB"), (17, "AB")]
    prices = {i: p for i, _, p in good}
    assert prices[5] == 7.0 and prices[6] == 1.0 and prices[8] != prices[8] and prices[9] == 990.0
    assert prices[16] == 0.5 and prices[17] == 0.01
    bad = collect(quote_rejects(rows), "line_id", "reason")
    assert bad == [(2, "bad_date"), (3, "bad_date"), (4, "bad_date"), (7, "bad_price"), (11, "bad_price"),
                   (12, "empty_company"), (13, "too_few_fields"), (14, "null"), (15, "bad_date")]


def test_bucketed_trailing_mean_equals_one_window_per_key(spark):
    rnd = random.Random(3)
    data = [(("HOT" if rnd.random() < 0.6 else f"K{rnd.randint(1, 5)}"), rnd.randint(0, 400), i,
             float(rnd.randint(1, 1000)) if rnd.random() > 0.02 else float("nan")) for i in range(3000)]
    df = spark.createDataFrame(data, "key string, t long, id long, v double")
    for window in (2, 5, 20):
        plain = trailing_mean(df, ["key"], ["t", "id"], "v", window, rows_per_bucket=None)
        split = trailing_mean(df, ["key"], ["t", "id"], "v", window, rows_per_bucket=7)
        a = {r.id: r.moving_avg for r in plain.collect()}
        b = {r.id: r.moving_avg for r in split.collect()}
        assert a.keys() == b.keys()
        for k in a:
            assert (a[k] != a[k] and b[k] != b[k]) or abs(a[k] - b[k]) < 1e-9, (window, k)


def test_prices_render_in_shortest_plain_decimal(spark):
    df = spark.createDataFrame([(574.01,), (9.9e9,), (-3.0,), (0.0001,), (float("nan"),), (1234567.5,)], "p double")
    assert [r.t for r in df.select(plain_decimal(F.col("p")).alias("t")).collect()] == [
        "574.01", "9900000000.0", "-3.0", "0.0001", "NaN", "1234567.5"]


def test_beta_of_prices_that_stand_still(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    rows = [("FLAT", d, 0.0) for d in days] + [(c, d, k * 0.1) for c in ("UP", "TOO") for k, d in enumerate(days)]
    returns = spark.createDataFrame(rows, "company string, date date, change double")
    assert collect(market_beta(returns, market_returns(returns))) == [
        ("FLAT", 3, 0.0, None), ("TOO", 3, pytest.approx(1), pytest.approx(1)), ("UP", 3, pytest.approx(1), pytest.approx(1))]
    alone = returns.where("company = 'FLAT'")
    assert collect(market_beta(alone, market_returns(alone))) == [("FLAT", 3, None, None)]
