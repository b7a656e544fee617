"""Pairs from shared lists: right for hubs and cut batches, and no pair is shuffled once it is built."""

import os
from collections import defaultdict

import pytest

from quarry.operators import graph as G
from quarry.plans import contacts, friends
from tests.helpers import collect

# invented lists: 0 lists everybody, some list each other, 40 lists nobody
EDGES = [(0, k) for k in range(1, 40)] + [(k, (k * 7) % 40) for k in range(1, 40) if k * 7 % 40 != k] + [(k, k % 5) for k in range(6, 30)]


@pytest.fixture()
def edges(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")  # cuts users in two
    yield spark.createDataFrame(sorted(set(EDGES)), "src long, dst long")
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def linked(friends_too=False):
    lists, found = defaultdict(set), defaultdict(list)
    for a, b in EDGES:
        lists[a].add(b)
    for via in sorted(lists):
        for a in lists[via]:
            for b in lists[via] - {a}:
                if friends_too or b not in lists[a]:
                    found[a, b].append(via)
    return found


def shuffles_pairs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "MapInArrow" not in plan or "Exchange" in plan.split("MapInArrow")[0]


def test_maps_of_users_are_built_where_lists_arrive(spark, edges):
    users = spark.range(41).withColumnRenamed("id", "user")
    got = G.suggestions_by_user(edges, users, hub_split=4)
    assert not shuffles_pairs(got)
    maps = {r.user: r.suggestions for r in got.collect()}
    assert {(a, b): via for a, m in maps.items() for b, via in m.items()} == linked()
    assert set(maps) == set(range(41)) and maps[40] == {}


def test_best_candidates_are_chosen_where_lists_arrive(edges):
    best = G.suggestion_counts(edges, hub_split=4, best=2)
    assert not shuffles_pairs(best)
    ranked = defaultdict(list)
    for (a, b), via in linked().items():
        ranked[a].append((-len(via), b))
    assert collect(best) == sorted((a, b, -n) for a, rows in ranked.items() for n, b in sorted(rows)[:2])
    assert collect(G.suggestion_counts(edges)) == sorted((a, b, len(via)) for (a, b), via in linked().items())


def test_suggestion_job_shuffles_lists_only(spark, data_root):
    assert not shuffles_pairs(friends.friend_suggestions_job(spark, os.path.join(data_root, "sf0.001")))


def test_suggested_pairs_are_not_shuffled(edges):
    pairs = G.suggestions(edges, hub_split=4)
    assert not shuffles_pairs(pairs)
    assert collect(pairs) == sorted((a, b, via, len(via)) for (a, b), via in linked().items())


def test_two_hop_pairs_are_not_shuffled(edges):
    pairs = G.two_hop(edges, hub_split=4)
    assert not shuffles_pairs(pairs)
    assert collect(pairs) == sorted((a, b, via) for (a, b), via in linked(friends_too=True).items())
    assert G.two_hop(edges.limit(0)).count() == 0


def test_contact_suggestions_shuffle_lists_only(spark, data_root):
    assert not shuffles_pairs(contacts.contact_suggestions(spark, os.path.join(data_root, "sf0.001")))


def test_mutual_suggestions_are_counted_where_lists_arrive(edges):
    pairs = G.mutual_suggestions(edges, hub_split=4)
    assert not shuffles_pairs(pairs)
    found = linked()
    assert collect(pairs) == sorted((a, b, len(via)) for (a, b), via in found.items() if a < b and (b, a) in found)
