import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import graph as G
from quarry.plans.friends import backtest
from quarry.sources.adjacency import list_rejects, parse_contact_lines, parse_friend_lines, valid_lists
from tests.helpers import collect, files_table, line_table

# the sample graph with string ids, and the one with integer ids
CONTACTS = ["100,200 300 400 500 600", "200,100 300 400", "300,100 200 400 500", "400,100 200 300",
            "500,100 300", "600,100"]
FRIENDS = ["1 2,3,4,5,6,7,8", "2 1,3,4,5,7", "3 1,2", "4 1,2,6", "5 1,2", "6 1,4", "7 1,2", "8 1"]


def contact_edges(spark, lines):
    return G.edges_from_lists(valid_lists(parse_contact_lines(line_table(spark, lines))))


def friend_lists(spark, lines):
    return valid_lists(parse_friend_lines(line_table(spark, lines)))


def suggestion_rows(spark, lines, **kw):
    lists = friend_lists(spark, lines)
    e = G.edges_from_lists(lists)
    maps = G.suggestion_maps(G.suggestions(e, **kw), G.all_users(e, G.owners_of(lists)))
    return {r.user: {k: list(v) for k, v in r.suggestions.items()} for r in maps.collect()}


def test_common_friends_of_the_sample_graph(spark):
    e = contact_edges(spark, CONTACTS)
    assert e.count() == 18 and G.undirected_pairs(e).count() == 9
    got = {(r.a, r.b): list(r.common) for r in G.common_friends(e).collect()}
    assert got == {
        ("100", "200"): ["300", "400"], ("100", "300"): ["200", "400", "500"], ("100", "400"): ["200", "300"],
        ("100", "500"): ["300"], ("100", "600"): [], ("200", "300"): ["100", "400"],
        ("200", "400"): ["100", "300"], ("300", "400"): ["100", "200"], ("300", "500"): ["100"],
    }


def test_suggestions_of_the_sample_graph(spark):
    lists = friend_lists(spark, FRIENDS)
    e = G.edges_from_lists(lists)
    assert e.count() == 24
    assert G.two_hop(e).count() == 54
    assert G.suggestions(e).count() == 32
    assert suggestion_rows(spark, FRIENDS) == {
        1: {}, 2: {6: [1, 4], 8: [1]},
        3: {4: [1, 2], 5: [1, 2], 6: [1], 7: [1, 2], 8: [1]},
        4: {3: [1, 2], 5: [1, 2], 7: [1, 2], 8: [1]},
        5: {3: [1, 2], 4: [1, 2], 6: [1], 7: [1, 2], 8: [1]},
        6: {2: [1, 4], 3: [1], 5: [1], 7: [1], 8: [1]},
        7: {3: [1, 2], 4: [1, 2], 5: [1, 2], 6: [1], 8: [1]},
        8: {2: [1], 3: [1], 4: [1], 5: [1], 6: [1], 7: [1]},
    }


def test_one_sided_lists_intersect_truly_and_keep_direction(spark):
    e = G.edges_from_lists(friend_lists(spark, ["1 2,3", "2 1"]))
    assert collect(G.common_friends(e), "a", "b") == [(1, 2), (1, 3)]
    assert all(len(r.common) == 0 for r in G.common_friends(e).collect())
    assert suggestion_rows(spark, ["1 2,3", "2 3"]) == {1: {}, 2: {}, 3: {2: [1]}}


def test_lines_union_per_owner_and_self_loops_drop(spark):
    adj = G.adjacency(friend_lists(spark, ["1 2", "1 3", "9", "4 4,5", "6 7, 8 ,,"]))
    assert {r.user: list(r.friends) for r in adj.collect()} == {1: [2, 3], 9: [], 4: [5], 6: [7, 8]}


def test_friend_line_rejects(spark):
    lines = [None, "  ", "x17 1,2", "12a", "1 2,x17", "1 2,123456789012345678901", "1 2,-", "1\t 2 , 3", "1 2 3"]
    rejected = collect(list_rejects(parse_friend_lines(line_table(spark, lines))), "line_no", "reason")
    assert rejected == [(1, "null"), (2, "blank"), (3, "bad_owner"), (4, "bad_owner"), (5, "bad_friend"),
                        (6, "bad_friend"), (7, "bad_friend"), (9, "bad_friend")]


def test_contact_rejects_and_case_sensitive_ids(spark):
    lines = [None, " \t", ",a b", "  ,a", "h", "h,", "Ab,ab  AB ab"]
    parsed = parse_contact_lines(line_table(spark, lines))
    assert collect(list_rejects(parsed), "line_no", "reason") == [(1, "null"), (2, "blank"), (3, "empty_owner"),
                                                                   (4, "empty_owner")]
    adj = {r.user: list(r.friends) for r in G.adjacency(valid_lists(parsed)).collect()}
    assert adj == {"h": [], "Ab": ["AB", "ab"]}


def test_salted_two_hop_equals_the_plain_self_join(spark, data_root):
    from quarry.plans.friends import edges

    e = edges(spark, os.path.join(data_root, "sf0.001")).cache()
    plain = collect(G.two_hop(e, hub_split=1 << 30).select("user", "candidate", F.array_join("via", ",")))
    salted = collect(G.two_hop(e, hub_split=3).select("user", "candidate", F.array_join("via", ",")))
    assert plain == salted


def test_triangles_and_common_friend_sizes_agree_on_a_symmetric_graph(spark):
    e = G.edges_from_lists(friend_lists(spark, FRIENDS))
    triangles = G.triangle_count(e).first().triangles
    sizes = G.common_friends(e).agg(F.sum(F.size("common"))).first()[0]
    assert sizes == 3 * triangles == 3 * 5


def test_pair_estimate_is_close_to_the_exact_count(spark, data_root):
    from quarry.plans.friends import edges

    e = edges(spark, os.path.join(data_root, "sf0.01"))
    exact = G.two_hop(e).count()
    row = G.two_hop_pair_estimate(e).first()
    assert abs(row.pairs_est - exact) <= 0.02 * exact
    assert row.generated == G.wedge_sizes(e).agg(F.sum("pairs")).first()[0]


def test_influence_solves_its_equations(spark):
    """Against the solved linear system, with users that list nobody and one that everybody lists."""
    edges = [(k, 0) for k in range(1, 30)] + [(k, k + 1) for k in range(1, 20)] + [(0, 5), (5, 31)]
    n, damping, passed = 33, 0.85, np.zeros((33, 33))
    for a, b in edges:
        passed[b, a] = 1 / sum(src == a for src, _ in edges)
    passed[:, passed.sum(axis=0) == 0] = 1 / n
    exact = np.linalg.solve(np.eye(n) - damping * passed, np.full(n, (1 - damping) / n))
    users = spark.range(n).withColumnRenamed("id", "user")
    got = dict(collect(G.influence(spark.createDataFrame(edges, "src long, dst long"), users)))
    assert [got[k] for k in range(n)] == pytest.approx(exact.tolist(), rel=1e-3)
    assert collect(G.influence(spark.createDataFrame([], "src long, dst long"), users.limit(0))) == []


def test_suggestions_from_early_files_are_checked_against_all(spark):
    # 1 links 2, 3 and 4 early; 2 lists 3 later, and 5's list is too late to suggest anything
    table = files_table(spark, {"graph/a": ["1 2,3,4"], "graph/b": [None], "graph/c": ["2 3", "5 6,7"]})
    lines = valid_lists(parse_friend_lines(table))
    assert collect(backtest(lines, table)) == [(1, 6, 1, pytest.approx(1 / 6))]
