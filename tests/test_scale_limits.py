"""Inputs that are unusual in size, age or shape: long lists, late files, changed settings, hot keys."""

import os
import time

from pyspark.sql import functions as F

from quarry.operators import bigrams as B
from quarry.operators.components import connected_components
from quarry.operators.ordering import top_k
from quarry.operators.series import ranged_buckets, trailing_mean
from quarry.plans.quotes import plain_decimal
from quarry.sources.adjacency import parse_friend_lines
from tests.helpers import collect, line_table


def test_friend_list_of_any_length(spark):
    ids = ",".join(map(str, range(1, 200_001)))
    rows = parse_friend_lines(line_table(spark, [f"7 {ids}", f"8 {ids},12a"]))
    assert collect(rows.where("reason IS NULL").select("owner", F.size("friends").alias("n"))) == [(7, 200_000)]
    assert collect(rows.where("reason IS NOT NULL"), "owner", "reason") == [(8, "bad_friend")]


def test_top_k_beyond_the_pushed_limit(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 2).alias("g"))
    best = top_k(rows, [F.col("id").desc()], 1001)
    assert "TakeOrderedAndProject" in best._jdf.queryExecution().executedPlan().toString()
    assert [r["id"] for r in best.orderBy("rank").collect()] == list(range(4999, 3998, -1))
    grouped = top_k(rows, [F.col("id").asc()], 1500, partition_by=["g"])
    assert collect(grouped, "g", "rank", "id") == [(g, k + 1, 2 * k + g) for g in (0, 1) for k in range(1500)]


def test_one_word_starts_most_pairs(spark):
    rows = [("the", f"w{k}", 1) for k in range(900)] + [("a", "b", 3)]
    counts = spark.createDataFrame(rows, "w1 string, w2 string, n long")
    freqs = B.relative_frequency(counts)
    assert collect(freqs, "w1", "w2", "total", "rel_freq") == sorted(
        [("the", f"w{k}", 900, 1 / 900) for k in range(900)] + [("a", "b", 3, 1.0)])
    assert collect(B.top_followers(counts, 1), "w1", "w2", "rank", "total") == [("a", "b", 1, 3), ("the", "w0", 1, 900)]


def test_prices_read_back_as_written(spark):
    prices = [0.00012345678901234567, 0.0001, 0.00099999, 0.000105, 12.5, 1e7, 123456789.25, 9.99e15]
    rows = spark.createDataFrame([(p,) for p in prices], "p double").select("p", plain_decimal(F.col("p")).alias("t")).collect()
    assert all(float(r["t"]) == r["p"] and "E" not in r["t"] for r in rows)
    assert rows[1]["t"] == "0.0001"


def test_connected_components(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(5, k) for k in range(1000, 1100)]
    edges = spark.createDataFrame([*chain, *star, (9, 9), (3, None), (1050, 4)], "a long, b long")
    got = dict(collect(connected_components(edges)))
    assert got == {**{k: 100 for k in range(100, 161)}, **{k: 4 for k in [4, 5, *range(1000, 1100)]}, 9: 9}


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_far_off_date_keeps_buckets_even(spark):
    rows = spark.range(20_001).select(F.lit("K").alias("k"), F.when(F.col("id") == 0, -10**15).otherwise(F.col("id")).alias("t"))
    sizes = [r["count"] for r in ranged_buckets(rows, ["k"], ["t"], 20).groupBy("_b").count().collect()]
    assert sum(sizes) == 20_001 and len(sizes) == 20 and max(sizes) < 2_000
    means = trailing_mean(rows.withColumn("v", F.col("t").cast("double")), ["k"], ["t"], "v", 3, rows_per_bucket=1_000)
    assert means.where("t > 3 AND moving_avg != t - 1").count() == 0 and means.count() == 20_001


def test_many_small_keys_are_dealt_to_more_tasks(spark):
    rows = spark.range(2_000).selectExpr("id % 400 AS k", "id AS t", "double(id) AS v")
    means = trailing_mean(rows, ["k"], ["t"], "v", 2, rows_per_bucket=20)
    sizes = means.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert sizes[0] <= 100 and sizes[1] == 2_000
