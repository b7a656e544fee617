"""Joins by time, dominance counts, the value cube, re-sent files and JSON fields against plain-Python versions."""

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators import graph as G
from quarry.operators.dominance import ahead_in_both
from quarry.plans import events, jobs, orders, quotes
from tests.helpers import collect, files_table

T0 = dt.datetime(1969, 12, 31, 23, 0)


@pytest.mark.parametrize("rows_per_run", [7, 2_000])
def test_customers_ahead_in_both_measures(spark, rows_per_run):
    rng = random.Random(7)
    rows = [(rng.choice("xxxy"), float(rng.choice([-1, 0, 0, 0, 2.5, 7, *range(9, 40)])), rng.randint(0, 6)) for _ in range(300)]
    found = ahead_in_both(spark.createDataFrame(rows, "g string, v double, n long"), "g", "v", "n", rows_per_run)
    assert {tuple(r) for r in found.collect()} == {(g, v, n, sum(a == g and b > v and c > n for a, b, c in rows)) for g, v, n in rows}


def test_customers_without_segment_or_balance_rank_nowhere(spark):
    rows = [(1, "s", 5.0, 1), (2, "s", 9.0, 3), (3, None, 99.0, 9), (4, "s", None, 9), (5, "s", float("nan"), 9), (6, "s", 9.0, 3)]
    found = orders.outranked(spark.createDataFrame(rows, "c_custkey long, c_mktsegment string, c_acctbal double, orders long"))
    assert {r["c_custkey"]: r["outranked_by"] for r in found.collect()} == {1: 2, 2: 0, 3: None, 4: None, 5: None, 6: 0}


def test_value_cube_equals_each_level_on_its_own(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["R", None]), rng.choice(["N1", "N2", None]), rng.choice(["s", "t"]), rng.choice([2020, None]),
             rng.choice([1.5, 2.0, None]), rng.choice([None, *range(50)])) for _ in range(400)]
    found = orders.value_cube(spark.createDataFrame(rows, "region string, nation string, segment string, year int, value double, customer long"))
    expected = {}
    for place in orders.PLACES:
        for more in ((), ("segment",), ("year",), ("segment", "year")):
            level = [*place, *more]
            for row in rows:
                group = tuple(v if d in level else None for d, v in zip(orders.DIMENSIONS, row))
                expected.setdefault((",".join(level), *group), []).append(row)
    assert found.count() == len(expected)
    for r in found.collect():
        group = expected[tuple(r[:5])]
        values = [row[4] for row in group if row[4] is not None]
        assert (r["orders"], r["value"]) == (len(group), sum(values) if values else None)
        assert r["customers"] == pytest.approx(len({row[5] for row in group} - {None}), rel=0.02)


def test_resent_files_are_compared_as_collections_of_lines(spark, scratch):
    # invented deliveries
    lines = files_table(spark, {
        "q/v/a.csv": ["x", "x", "x", None, "gone", "cr\r"], "q/v/resent/a.csv": ["x", None, "x", "new", "cr", None],
        "q/resent/v/b.csv": ["x"], "resent/c.csv": ["only"], "q/v/resent/d.csv": ["same"], "q/v/d.csv": ["same"]})
    found = quotes.redelivery_audit(quotes.redelivery_differences(lines))
    assert collect(found) == [("q/v/resent/a.csv", 6, 6, 3, 3, 3), ("q/v/resent/d.csv", 1, 1, 1, 0, 0), ("resent/c.csv", 0, 1, 0, 0, 1)]
    lines.write.parquet(os.path.join(scratch, "lines"))
    jobs.resent_delivery_audit(spark, os.path.join(scratch, "lines"), os.path.join(scratch, "out"))
    changes = spark.read.parquet(os.path.join(scratch, "out", "resent_delivery_changes")).where("path LIKE '%a.csv'")
    assert Counter((r["change"], r["line"]) for r in changes.collect()) == Counter(
        [("removed", "x"), ("removed", "gone"), ("removed", "cr\r"), ("added", "new"), ("added", "cr"), ("added", None)])


def test_json_fields_are_found_at_any_depth(spark):
    texts = ['{"a": {"b.c": [1, 2.5, "x", null, [true]]}, "é": -1e3}', '{"a": null}', "7", "", "{", "NaN", '{"a": 1, "a": {}}', None,
             '"t"', '[[], {}]', "[" * 100_000, "1e999", '{"\\ud800": 1}', " {} "]
    found = events.json_profile(spark.createDataFrame([(t,) for t in texts], "props string"))
    rows = {(r["path"], r["type"]): (r["n"], r["min_value"], r["max_value"]) for r in found.collect()}
    assert rows["$.a.b.c[*]", "number"] == (2, 1.0, 2.5) and rows["$.a.b.c[*][*]", "boolean"] == (1, None, None)
    assert rows["$.é", "number"] == (1, -1000.0, -1000.0) and rows["$.a", "object"] == (2, None, None) and rows["$.a", "null"] == (1, None, None)
    assert rows["$", "invalid"][0] == 4 and rows["$[*]", "array"][0] == 1 and rows["$[*]", "object"][0] == 1
    assert sum(n for (path, _), (n, _, _) in rows.items() if path == "$") == len(texts) - 1


def test_pairs_of_a_hub_are_dealt_to_all_tasks(spark):
    ring = [(k, k % 4000 + 1) for k in range(1, 4001)]
    links = ring + [(0, k) for k in range(1, 4001)] + [(9999, k) for k in range(1, 4001)] + [(0, 9999)]
    edges = spark.createDataFrame(links + [(b, a) for a, b in links], "src long, dst long")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        pairs = G.undirected_pairs(edges).select("a", "b")
        degrees = G.out_degrees(edges)
        for dealt in (G._with_degree(pairs, "a", "b", "_d", degrees, 100), G._with_degree(pairs, "b", "a", "_d", degrees, 100),
                      G._expand_from_smaller(pairs, edges, 100)):
            sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
            assert len(sizes) == 8 and max(sizes) < 1.5 * sum(sizes) / 8
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    common = {(r["a"], r["b"]): r["common"] for r in G.common_friends(edges).where("a = 0").collect()}
    assert common[0, 9999] == list(range(1, 4001)) and common[0, 5] == [4, 6, 9999] and len(common) == 4001
