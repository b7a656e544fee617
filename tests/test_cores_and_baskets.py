import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from quarry.operators.graph import cores
from quarry.plans import friends, jobs, orders
from tests.helpers import collect, files_table, line_table


def peeled(links):
    """Core numbers by taking away the user with the fewest friends left, again and again."""
    left, found, core = {u: set(f) for u, f in links.items()}, {}, 0
    while left:
        user = min(left, key=lambda u: len(left[u]))
        core = max(core, len(left[user]))
        found[user] = core
        for friend in left.pop(user):
            left[friend].discard(user)
    return found


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_cores_agree_with_peeling(spark, data_root, tables):
    tables_dir = os.path.join(data_root, tables)
    links = defaultdict(set)
    for row in friends.friend_adjacency(spark, tables_dir).collect():
        links[row.user].update(row.friends)
        for friend in row.friends:
            links[friend].add(row.user)
    want = peeled(links)
    got = friends.friend_cores_job(spark, tables_dir).collect()
    assert {r.user: (r.friends, r.core) for r in got} == {u: (len(f), want[u]) for u, f in links.items()}
    assert len(got) == len(links)


def test_cores_of_string_ids_chains_and_loners(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "e"), ("e", "d")], "src string, dst string")
    users = spark.createDataFrame([(u,) for u in "abcdex"], "user string")
    assert collect(cores(edges, users)) == [("a", 2, 2), ("b", 2, 2), ("c", 3, 2), ("d", 2, 1), ("e", 1, 1), ("x", 0, 0)]
    assert collect(cores(edges.limit(0), users.limit(0))) == []


def counted_rules(lines):
    baskets = defaultdict(set)
    for basket, product in lines:
        if product is not None:
            baskets[basket].add(product)
    held = Counter(s for b in baskets.values() for k in range(1, len(b) + 1) for s in combinations(sorted(b), k))
    rules = {}
    for items, n in held.items():
        if len(items) > 1 and n * orders.BASKETS_PER_SET >= len(baskets):
            for last in items:
                rest = tuple(i for i in items if i != last)
                rules[rest, last] = (n, n / held[rest], n / held[rest] * len(baskets) / held[last,])
    return rules


def same_rules(df, want):
    rows = df.collect()
    assert len(rows) == len(want)
    for r in rows:
        n, confidence, lift = want[tuple(r.antecedent), r.consequent]
        assert r.baskets == n and r.confidence == pytest.approx(confidence) and r.lift == pytest.approx(lift)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_rules_agree_with_counting_every_subset(spark, data_root, tables):
    tables_dir = os.path.join(data_root, tables)
    lineitem, part = (spark.read.parquet(os.path.join(tables_dir, f"{t}.parquet")) for t in ("lineitem", "part"))
    names = defaultdict(set)
    for row in part.select("p_partkey", "p_name").collect():
        names[row.p_partkey].add(row.p_name)
    lines = [(r.l_orderkey, n) for r in lineitem.select("l_orderkey", "l_partkey").collect() for n in names.get(r.l_partkey, ())]
    same_rules(orders.basket_rules_job(spark, tables_dir), counted_rules(lines))


def test_rules_leave_out_rare_sets_and_keep_those_at_the_limit(spark):
    lines = [(1, "tea"), (1, "jam"), (2, "tea"), (2, "jam"), (2, "jam"), (3, "tea"), (3, "ink"), (4, None)]
    lines += [(k, "tea" if k % 2 else f"rare {k}") for k in range(5, 2001)]
    rules = counted_rules(lines)
    assert set(rules) == {(("jam",), "tea"), (("tea",), "jam")}
    same_rules(orders.basket_rules(spark.createDataFrame(lines, "basket long, product string")), rules)
    assert orders.basket_rules(spark.createDataFrame([(1, None)], "basket long, product string")).count() == 0


def test_sets_grow_until_none_is_frequent(spark):
    baskets = spark.createDataFrame([(list("abc"),)] * 3 + [(list("abcd"),), (["a"],), (["b", "d"],)], "items array<string>")
    got = {"".join(r["items"]): r["n"] for r in orders.frequent_sets(baskets, 3).collect()}
    assert got == {"a": 5, "b": 5, "c": 4, "ab": 4, "ac": 4, "bc": 4, "abc": 4}


def test_jobs_write_index_beta_cores_and_rules(spark, scratch, data_root):
    out = os.path.join(scratch, "out")
    text = os.path.join(scratch, "corpus")
    files_table(spark, {"a.txt": ["an ox an", None], "b.txt": ["an", ""], "c.txt": [" "]}).write.parquet(text)
    jobs.document_index(spark, text, out)
    index = spark.read.parquet(os.path.join(out, "document_index"))
    assert collect(index, "token", "path", "n", "documents") == [("an", "a.txt", 2, 2), ("an", "b.txt", 1, 2), ("ox", "a.txt", 1, 1)]
    assert [r.weight for r in index.where("token = 'an'").collect()] == [0.0, 0.0]

    quotes = os.path.join(scratch, "quotes")
    line_table(spark, ["A,2024-01-01,1", "A,2024-01-02,2", "A,2024-01-03,2", "B,2024-01-01,1", "B,2024-01-02,3", "B,2024-01-03,3",
                       "C,2024-01-03,5", "bad"]).write.parquet(quotes)
    jobs.market_beta(spark, quotes, out)
    assert [r[0] for r in spark.read.parquet(os.path.join(out, "market_returns")).orderBy("date").select("market").collect()] == [1.5, 0.0]
    beta = {r.company: r for r in spark.read.parquet(os.path.join(out, "market_beta")).collect()}
    assert set(beta) == {"A", "B"} and beta["A"].beta == pytest.approx(1 / 1.5) and beta["B"].correlation == pytest.approx(1)
    assert spark.read.parquet(os.path.join(out, "quote_line_rejects")).count() == 1

    lists = os.path.join(scratch, "friends")
    line_table(spark, ["1 2,3", "2 3", "4"]).write.parquet(lists)
    jobs.friend_cores(spark, lists, out)
    assert collect(spark.read.parquet(os.path.join(out, "friend_cores"))) == [(1, 2, 2), (2, 2, 2), (3, 2, 2), (4, 0, 0)]

    jobs.basket_rules(spark, os.path.join(data_root, "sf0.001"), out)
    assert spark.read.parquet(os.path.join(out, "basket_rules")).count() > 0
