import datetime as dt
import math
import os

from pyspark.sql import functions as F

from quarry.operators import trades as TR
from quarry.plans import people, trades
from quarry.streaming.stateful import stored_averages


def _rank_ok(values, reported, q, slack):
    """True when ``reported`` is a value whose rank lies within ``slack`` of ceil(q n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return any(abs(r - target) <= slack * n for r in ranks)


def test_largest_trades_equals_dedupe_then_sort(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = [(r.rank, r.trade_id) for r in trades.largest_trades(spark, d).orderBy("rank").collect()]
    t = TR.distinct_trades(trades.feed(spark, d)).where(F.col("price").isNotNull() & F.col("qty").isNotNull())
    want = t.orderBy((F.col("price") * F.col("qty")).desc(), "trade_id").limit(10).collect()
    assert got == [(i + 1, r.trade_id) for i, r in enumerate(want)]


def test_price_quantiles_are_within_the_rank_bound(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {r.ticker: r for r in trades.trade_price_quantiles_approx(spark, d).collect()}
    priced = TR.distinct_trades(trades.feed(spark, d)).where(F.col("price").isNotNull())
    by_ticker = {}
    for r in priced.select("ticker", "price").collect():
        by_ticker.setdefault(r.ticker, []).append(r.price)
    assert set(got) == set(by_ticker)
    for t, vals in by_ticker.items():
        assert got[t].trades == len(vals)
        assert _rank_ok(vals, got[t].p50, 0.5, 0.001) and _rank_ok(vals, got[t].p99, 0.99, 0.001)


def test_age_quantiles_are_within_the_rank_bound(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = {r.sex: r for r in people.age_quantiles_by_sex_approx(spark, d).collect()}
    ages = {}
    for r in people.person_records(spark, d).select("sex", "age").collect():
        ages.setdefault(r.sex, []).append(r.age)
    for sex, vals in ages.items():
        row = got[sex]
        assert row.rows == len(vals)
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.99, row.p99)):
            assert _rank_ok(vals, v, q, 0.01)


def test_distinct_token_estimates_are_within_two_percent(spark, data_root):
    from quarry.functions import tokens
    from quarry.plans.corpus import distinct_tokens_by_collection_approx, physical
    from quarry.sources.corpus import collection_of

    d = os.path.join(data_root, "sf0.01")
    est = {r.collection: r for r in distinct_tokens_by_collection_approx(spark, d).collect()}
    toks = physical(spark, d).select(collection_of(F.col("path")).alias("c"), F.explode(tokens(F.col("text"))).alias("t"))
    exact = {r.c: (r.d, r.n) for r in toks.groupBy("c").agg(F.count_distinct("t").alias("d"), F.count("t").alias("n")).collect()}
    assert set(est) == set(exact)
    for c, (dn, n) in exact.items():
        assert abs(est[c].distinct_tokens - dn) <= 0.02 * dn and est[c].tokens == n


def _trade(i, ts_min, price, recv_min=None):
    base = dt.datetime(2025, 3, 3, 14, 0, tzinfo=dt.timezone.utc)
    ts = base + dt.timedelta(minutes=ts_min)
    recv = base + dt.timedelta(minutes=recv_min if recv_min is not None else ts_min)
    return (i, "ABCDE", ts, price, 100, "V1", recv)
