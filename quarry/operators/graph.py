"""Friendship-graph operators over a directed edge table ``edges(src, dst)``.

``dst`` is in the list of ``src``; edges are distinct and never self-loops. Ids may be
any orderable type (bigint or string). Everything is joins and aggregates on edges; a
friend list is only collected into an array where a result column needs one.

Skew: the graphs have hub users listed by (and listing) a large share of everybody.
* ``two_hop`` and the suggestions send each list to everybody in it as one array, and pair
  users where these arrive (see ``quarry.operators.shared_lists``). A list of ``d`` users is
  cut into ``ceil(d / hub_split)`` parts, so a hub's ``d * d`` ids are sent by many tasks.
* ``common_friends`` and ``triangle_count`` expand every pair from its endpoint with the
  smaller list and check membership with an equi-join on ``(owner, friend)``; the work is
  the sum over pairs of the smaller degree, no hub list is ever shipped per edge, and the
  pairs of a hub are dealt to all tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.components import connected_components
from quarry.operators.joins import BROADCAST_MAX_ROWS, join_bounded
from quarry.operators.shared_lists import counted_pairs, listed_pairs, mapped_pairs, with_lists

# Largest share of one user's list that one task pairs with the whole list.
HUB_SPLIT = 4096


def edges_from_lists(lists: DataFrame) -> DataFrame:
    """Distinct directed edges from parsed list rows ``owner, friends``; self-loops dropped."""
    return lists.select(F.col("owner").alias("src"), F.explode("friends").alias("dst")) \
        .where(F.col("src") != F.col("dst")).distinct()


def owners_of(lists: DataFrame) -> DataFrame:
    """Distinct owners of list rows, as ``user``."""
    return lists.select(F.col("owner").alias("user")).distinct()


def adjacency(lists: DataFrame) -> DataFrame:
    """``user, friends``: one row per owner, the ascending duplicate-free union of its lines.

    The owner itself is removed; an owner whose lines list nobody else gets ``[]``.
    """
    exploded = lists.select(F.col("owner").alias("user"), F.explode_outer("friends").alias("f"))
    kept = exploded.select("user", F.when(F.col("f") != F.col("user"), F.col("f")).alias("f"))
    return kept.groupBy("user").agg(F.array_sort(F.collect_set("f")).alias("friends"))


def all_users(edges: DataFrame, owners: DataFrame) -> DataFrame:
    """Every user seen as owner or as listed friend, as ``user``."""
    return owners.select("user").unionByName(edges.select(F.col("dst").alias("user"))).distinct()


def out_degrees(edges: DataFrame) -> DataFrame:
    """``src, deg``: list size of every user with at least one edge."""
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """``a, b, both``: each connected pair once with ``a < b``; ``both`` when each lists the other."""
    return edges.select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).groupBy("a", "b").agg((F.count(F.lit(1)) == 2).alias("both"))


def _in_parts(edges: DataFrame, hub_split: int) -> DataFrame:
    """``edges`` with ``_k``: into how many parts the list of ``src`` is cut."""
    # only hubs need their degree: a small side, so a hub's list is not gathered for this join
    hubs = out_degrees(edges).where(F.col("deg") > hub_split)
    return join_bounded(edges, hubs, "src", "left").withColumn(
        "_k", F.coalesce(F.ceil(F.col("deg") / F.lit(hub_split)), F.lit(1)).cast("long"))


def _salted_wedges(edges: DataFrame, hub_split: int) -> DataFrame:
    """``user, candidate, via`` for every ordered pair of distinct users in one list."""
    e = _in_parts(edges, hub_split)
    left = e.select(
        F.col("src").alias("via"), F.col("dst").alias("user"),
        F.pmod(F.xxhash64("dst"), F.col("_k")).alias("_salt"),
    )
    right = e.select(
        F.col("src").alias("via"), F.col("dst").alias("candidate"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_k") - 1)).alias("_salt"),
    )
    return left.join(right, ["via", "_salt"]).where(F.col("user") != F.col("candidate")) \
        .select("user", "candidate", "via")


def _shared_lists(edges: DataFrame, hub_split: int, known: DataFrame | None = None, users: DataFrame | None = None) -> DataFrame:
    """Everybody with the lists they stand in, and with their ``known(user, friends)``; of ``users`` only, if given."""
    e = _in_parts(edges, hub_split)
    parts = e.groupBy(F.col("src").alias("via"), F.pmod(F.xxhash64("dst"), F.col("_k")).alias("part")).agg(
        F.collect_list("dst").alias("friends"))
    members = e.select(F.col("src").alias("via"), F.col("dst").alias("user"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.col("_k") - 1)).alias("part"))
    if users is not None:
        members = members.join(users.select("user"), "user", "left_semi")
    return with_lists(members, parts, known)


def _list_parts(edges: DataFrame, hub_split: int = HUB_SPLIT) -> DataFrame:
    """``src, friends``: everybody's list, that of a hub in several rows of about ``hub_split`` friends."""
    return _in_parts(edges.checkpoint(), hub_split).groupBy("src", F.pmod(F.xxhash64("dst"), F.col("_k")).alias("_part")).agg(
        F.collect_list("dst").alias("friends")).drop("_part")


def _own_lists(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("user")).agg(F.collect_list("dst").alias("friends"))


def collect_sorted(rows: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """``*keys, out``: the ascending array of ``value`` per key, for rows unique per (keys, value).

    Rows are hash-partitioned on the keys and sorted inside each partition before the
    grouping, so the aggregate runs over sorted runs in one stage. A map-side partial
    aggregate would not shrink such rows (every row is distinct), it would only
    serialise one list buffer per row.
    """
    return rows.repartition(*keys).sortWithinPartitions(*keys, value) \
        .groupBy(*keys).agg(F.array_sort(F.collect_list(value)).alias(out))


def two_hop(edges: DataFrame, hub_split: int = HUB_SPLIT, users: DataFrame | None = None) -> DataFrame:
    """``user, candidate, via``: ordered pairs linked by some ``v`` listing both.

    ``via`` is the ascending array of all such ``v``. Existing friendships are kept.
    With ``users``, only rows for those users.
    """
    return listed_pairs(_shared_lists(edges.checkpoint(), hub_split, users=users))


def suggestions(edges: DataFrame, hub_split: int = HUB_SPLIT, max_linker_degree: int | None = None,
                users: DataFrame | None = None) -> DataFrame:
    """``user, candidate, via, mutual``: two-hop pairs where ``candidate`` is not in the user's list.

    With ``max_linker_degree`` only users listing at most that many others may link;
    with ``users``, only suggestions for those users are computed.
    """
    edges = edges.checkpoint()
    linking = edges
    if max_linker_degree is not None:
        small = out_degrees(edges).where(F.col("deg") <= max_linker_degree).select("src")
        linking = edges.join(small, "src", "left_semi")
    fresh = listed_pairs(_shared_lists(linking, hub_split, _own_lists(edges), users))
    return fresh.withColumn("mutual", F.size("via").cast("int"))


def suggestion_counts(edges: DataFrame, hub_split: int = HUB_SPLIT, best: int | None = None) -> DataFrame:
    """``user, candidate, mutual``: ``suggestions`` with linking users counted instead of listed.

    With ``best``, only that many for each user: those with most linking users, then the smallest.
    """
    edges = edges.checkpoint()
    return counted_pairs(_shared_lists(edges, hub_split, _own_lists(edges)), best)


def suggestions_by_user(edges: DataFrame, users: DataFrame, hub_split: int = HUB_SPLIT) -> DataFrame:
    """``user, suggestions``: candidate -> linking users for each of ``users``, empty map when none.

    The rows of ``suggestion_maps`` over ``suggestions``, built where a user's lists arrive.
    """
    edges = edges.checkpoint()
    none = F.array().cast(T.ArrayType(edges.schema["dst"].dataType))
    # every user has a row of known friends, and so a result
    known = users.join(_own_lists(edges), "user", "left").select("user", F.coalesce("friends", none).alias("friends"))
    return mapped_pairs(_shared_lists(edges, hub_split, known, users))


def mutual_suggestions(edges: DataFrame, hub_split: int = HUB_SPLIT) -> DataFrame:
    """``a, b, mutual``: pairs ``a < b`` that some user lists together and that do not list each other.

    Counted, not listed: no array of linking users is built.
    """
    edges = edges.checkpoint()
    friends = _own_lists(undirected_pairs(edges).select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return counted_pairs(_shared_lists(edges, hub_split, friends), upward=True).toDF("a", "b", "mutual")


def networks(edges: DataFrame, users: DataFrame) -> DataFrame:
    """``user, component, size``: each of ``users`` with the smallest id of its network and the network's size."""
    alone = users.select(F.col("user").alias("src"), F.col("user").alias("dst"))
    found = connected_components(edges.unionByName(alone), "src", "dst").checkpoint()
    # checkpointed, so that the join has an exchange of its own, which can split a giant network
    sizes = found.groupBy("component").agg(F.count("*").alias("size")).checkpoint()
    return found.join(sizes, "component").select(F.col("node").alias("user"), "component", "size")


def suggestion_hits(early: DataFrame, edges: DataFrame) -> DataFrame:
    """``mutual, suggestions, came_true, hit_rate``: suggestions from ``early`` edges that are in ``edges``."""
    later = edges.select(F.col("src").alias("user"), F.col("dst").alias("candidate"), F.lit(1).alias("_hit"))
    return suggestion_counts(early).join(later, ["user", "candidate"], "left").groupBy("mutual").agg(
        F.count("*").alias("suggestions"), F.count("_hit").alias("came_true")
    ).withColumn("hit_rate", F.col("came_true") / F.col("suggestions"))


def influence(edges: DataFrame, users: DataFrame, damping: float = 0.85, tolerance: float = 2e-4) -> DataFrame:
    """``user, rank``: PageRank of ``users``, who pass their rank to those they list.

    Users that list nobody pass it to everybody alike. Ranks sum to 1. Each round shrinks
    the distance to the exact solution by ``damping`` or more; rounds go on until what is
    left to come is below ``tolerance`` of every single rank. Ranks travel to whole lists, and what flows to a
    user is summed before it is shuffled, so a user that very many list is no burden; each round is checkpointed.
    """
    lists = _list_parts(edges).checkpoint()
    degrees = lists.groupBy("src").agg(F.sum(F.size("friends")).alias("deg"))
    ranks = users.join(degrees, users.user == degrees.src, "left").select("user", "deg").checkpoint()
    n, listing = ranks.agg(F.count("*"), F.count("deg")).first()
    ranks = ranks.withColumn("rank", F.lit(1 / max(n, 1)))
    idle = (n - listing) / max(n, 1)
    while n:
        shares = ranks.where("deg IS NOT NULL").select(F.col("user").alias("src"), (F.col("rank") / F.col("deg")).alias("_share"))
        passed = lists.join(shares, "src").select(F.explode("friends").alias("dst"), "_share").groupBy("dst").agg(F.sum("_share").alias("_in"))
        rank = (1 - damping + damping * idle) / n + damping * F.coalesce("_in", F.lit(0.0))
        after = ranks.join(passed, ranks.user == passed.dst, "left").select(
            "user", "deg", rank.alias("rank"), (F.abs(rank - F.col("rank")) / rank).alias("_change")).checkpoint()
        change, idle = after.agg(F.max("_change"), F.coalesce(F.sum(F.when(F.col("deg").isNull(), F.col("rank"))), F.lit(0.0))).first()
        ranks = after.drop("_change")
        if change * damping / (1 - damping) <= tolerance:
            break
    return ranks.select("user", "rank")


def _still_reached(reach: Column, drops: Column) -> Column:
    """``reach`` less the friends that fell below each value, cut where too few are left."""
    def left(n: Column, i: Column) -> Column:
        return n - F.aggregate(drops, F.lit(0), lambda fell, d: fell + F.when((d["core"] <= i) & (i < d["before"]), d["n"]).otherwise(0))

    return F.when(drops.isNull(), reach).otherwise(F.filter(F.transform(reach, left), lambda n, i: n > i))


def cores(edges: DataFrame, users: DataFrame, broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``user, friends, core``: for each of ``users`` the largest k of a group that links each member to k others of it.

    Direction is ignored. Everybody starts with the number of friends; each round lowers a
    user to the largest k for which k friends still have k or more, until nobody changes.
    ``reach`` holds how many friends have at least 1, 2, 3 ... and is as long as the user's own value.
    Only users that were lowered tell their friends, so all rounds together send a few rows for each link. These are
    counted by value before they are gathered, so a hub gets one for each different value, not for each friend.
    Rounds are checkpointed; their number grows with the longest chain of users that drop one after another.
    """
    pairs = undirected_pairs(edges).select("a", "b")
    lists = _list_parts(pairs.union(pairs.select("b", "a")).toDF("src", "dst")).withColumnRenamed("src", "user").checkpoint()
    degrees = lists.groupBy("user").agg(F.sum(F.size("friends")).alias("friends")).checkpoint()
    n_lowered, n_told = degrees.agg(F.count("*"), F.coalesce(F.sum("friends"), F.lit(0))).first()
    # k + 1 users with k links each: no core is above the root of all links
    most = F.lit(math.isqrt(n_told))
    start = F.least("friends", most).cast("int")
    state = degrees.select("user", "friends", F.array_repeat(F.col("friends").cast("int"), start).alias("reach"))
    lowered = degrees.select("user", most.alias("before"), start.alias("core"))
    while n_lowered:
        told = lists.join(F.broadcast(lowered) if n_lowered <= broadcast_rows else lowered, "user").select(
            F.explode("friends").alias("user"), "before", "core")
        drops = told.groupBy("user", "before", "core").agg(F.count("*").cast("int").alias("n")).groupBy("user").agg(
            F.collect_list(F.struct("before", "core", "n")).alias("_drops"))
        after = state.join(F.broadcast(drops) if n_told <= broadcast_rows else drops, "user", "left").select(
            "user", "friends", F.size("reach").alias("before"), _still_reached(F.col("reach"), F.col("_drops")).alias("reach")).checkpoint()
        lowered = after.where(F.size("reach") < F.col("before")).select("user", "friends", "before", F.size("reach").alias("core"))
        n_lowered, n_told = lowered.agg(F.count("*"), F.coalesce(F.sum("friends"), F.lit(0))).first()
        lowered, state = lowered.drop("friends"), after.drop("before")
    zero = F.lit(0).cast("long")
    return users.join(state, "user", "left").select(
        "user", F.coalesce("friends", zero).alias("friends"), F.when(F.col("reach").isNull(), 0).otherwise(F.size("reach")).alias("core"))


def suggestion_maps(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """``user, suggestions``: candidate -> linking users, one row per user, empty map when none."""
    entries = pairs.groupBy("user").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("candidate", "via")))).alias("suggestions")
    )
    empty = F.create_map().cast(T.MapType(pairs.schema["candidate"].dataType, pairs.schema["via"].dataType))
    return users.join(entries, "user", "left").select("user", F.coalesce("suggestions", empty).alias("suggestions"))


def _with_degree(pairs: DataFrame, end: str, other: str, out: str, degrees: DataFrame, hub_split: int) -> DataFrame:
    """Add ``out``: the list size of the user in column ``end``, 0 without a list.

    Hubs, which may stand in a large share of all pairs, get theirs from a small side. Their
    pairs are then dealt out by the ``other`` end, so they gather in no task.
    """
    hubs = degrees.where(F.col("deg") > hub_split).select(F.col("src").alias(end), F.col("deg").alias("_hub"))
    pairs = join_bounded(pairs, hubs, end, "left").withColumn(
        "_deal", F.when(F.col("_hub").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(other), F.lit(1 << 20))))
    others = degrees.where(F.col("deg") <= hub_split).select(F.col("src").alias(end), "deg", F.lit(0).cast("long").alias("_deal"))
    return pairs.join(others, [end, "_deal"], "left").withColumn(out, F.coalesce("_hub", "deg", F.lit(0))).drop("_hub", "deg", "_deal")


def _expand_from_smaller(pairs: DataFrame, nbrs: DataFrame, hub_split: int = HUB_SPLIT) -> DataFrame:
    """For pairs ``a, b``: rows ``a, b, o, w`` for ``w`` in the smaller list of the two, ``o`` the other end.

    ``nbrs(src, dst)`` gives the lists; a user without a list has degree 0. The list of a hub
    is only expanded beside another hub's, and then in parts of about ``hub_split`` users.
    """
    degrees = out_degrees(nbrs).checkpoint()
    with_deg = _with_degree(_with_degree(pairs, "a", "b", "_da", degrees, hub_split), "b", "a", "_db", degrees, hub_split)
    a_first = F.col("_da") <= F.col("_db")
    parts = F.ceil(F.greatest(F.lit(1), F.least("_da", "_db")) / hub_split)
    sides = with_deg.select(
        "a", "b",
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("_s"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("o"),
        F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("_part"),
    )
    hubs = degrees.where(F.col("deg") > hub_split)
    part = F.coalesce(F.pmod(F.xxhash64("dst"), F.ceil(F.col("deg") / hub_split)), F.lit(0))
    lists = join_bounded(nbrs, hubs, "src", "left").select(F.col("src").alias("_s"), F.col("dst").alias("w"), part.alias("_part"))
    return sides.join(lists, ["_s", "_part"]).drop("_s", "_part")


def _is_listed(rows: DataFrame, nbrs: DataFrame, owner: str, friend: str) -> DataFrame:
    """Keep rows whose ``friend`` column is in the list of their ``owner`` column."""
    return rows.join(nbrs.select(F.col("src").alias(owner), F.col("dst").alias(friend)), [owner, friend], "left_semi")


def common_friends(edges: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """``a, b, common`` for every connected pair ``a < b``: ascending array of users in both lists.

    Pairs with nothing in common keep an empty array. ``pairs`` defaults to
    ``undirected_pairs(edges)``.
    """
    if pairs is None:
        pairs = undirected_pairs(edges)
    pairs = pairs.select("a", "b")
    hits = _is_listed(_expand_from_smaller(pairs, edges), edges, "o", "w")
    common = collect_sorted(hits, ["a", "b"], "w", "common")
    empty = F.array().cast(T.ArrayType(edges.schema["dst"].dataType))
    return pairs.join(common, ["a", "b"], "left").select("a", "b", F.coalesce("common", empty).alias("common"))


def common_friend_counts(edges: DataFrame) -> DataFrame:
    """``a, b, mutual``: ``common_friends`` of every connected pair, counted instead of listed."""
    pairs = undirected_pairs(edges).select("a", "b")
    hits = _is_listed(_expand_from_smaller(pairs, edges), edges, "o", "w")
    counted = hits.groupBy("a", "b").agg(F.count("*").cast("int").alias("mutual"))
    return pairs.join(counted, ["a", "b"], "left").select("a", "b", F.coalesce("mutual", F.lit(0)).alias("mutual"))


def triangle_count(edges: DataFrame) -> DataFrame:
    """``triangles``: unordered triples of users that are pairwise connected (either direction)."""
    pairs = undirected_pairs(edges).select("a", "b")
    both_ways = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst")))
    # count each triangle x < y < z once: at pair (x, y) with third user z > y
    rows = _expand_from_smaller(pairs, both_ways).where(F.col("w") > F.col("b"))
    closed = _is_listed(rows, both_ways, "o", "w")
    return closed.agg(F.count(F.lit(1)).alias("triangles"))


def wedge_sizes(edges: DataFrame) -> DataFrame:
    """``user, degree, pairs``: for owners with at least two friends, ``pairs = d * (d - 1)``."""
    return out_degrees(edges).where(F.col("deg") >= 2).select(
        F.col("src").alias("user"), F.col("deg").alias("degree"),
        (F.col("deg") * (F.col("deg") - 1)).alias("pairs"),
    )


# log2 of the HyperLogLog sketch size (relative standard error about 0.2%)
SKETCH_LG_K = 18


def two_hop_pair_estimate(edges: DataFrame, hub_split: int = HUB_SPLIT, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """``pairs_est, generated``: estimated distinct two-hop pairs and the exact wedge count.

    The wedges are generated by the salted self-join and folded straight into
    HyperLogLog sketches map-side (one per task, merged at the end); no pair is
    shuffled.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("user", "candidate"), lg_k)
    est = _salted_wedges(edges, hub_split).agg(F.hll_sketch_estimate(sketch).cast("long").alias("pairs_est"))
    gen = wedge_sizes(edges).agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("generated"))
    return est.select("pairs_est", gen.select("generated").scalar().alias("generated"))
