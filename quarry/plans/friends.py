"""Queries over the integer-id friendship graph (``friend_lists``, lines ``user f1,f2``).

Lists are the union of an owner's valid lines with the owner removed; a user without a
list has an empty one. Direction is kept as listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph as G
from quarry.operators.ordering import top_k
from quarry.sources.adjacency import list_rejects, parse_friend_lines, valid_lists
from quarry.sources.lines import read_named_lines

TOP_SUGGESTIONS = 5
HUB_CAP = 1000


def friend_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid friend-list lines ``line_id, path, landed_at, owner, friends``."""
    return valid_lists(parse_friend_lines(read_named_lines(spark, tables_dir, "friend_lists")))


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.edges_from_lists(friend_lines(spark, tables_dir))


def friend_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user, friends``: one row per owner of a valid line."""
    return G.adjacency(friend_lines(spark, tables_dir))


def friend_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend-list lines that fail to parse, with the first reason."""
    return list_rejects(parse_friend_lines(read_named_lines(spark, tables_dir, "friend_lists")))


def friend_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct directed edges ``src, dst``."""
    return edges(spark, tables_dir)


def friend_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each connected pair ``a < b`` once, with whether both sides list each other."""
    return G.undirected_pairs(edges(spark, tables_dir))


def two_hop_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All friend-of-friend pairs with their linking users, existing friends included."""
    return G.two_hop(edges(spark, tables_dir))


def suggestion_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat suggestions ``user, candidate, via, mutual``, existing friends excluded."""
    return G.suggestions(edges(spark, tables_dir))


def top_suggestions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five suggestions with most mutual friends per user (ties by candidate)."""
    ranked = top_k(G.suggestion_counts(edges(spark, tables_dir), best=TOP_SUGGESTIONS), [F.col("mutual").desc(), F.col("candidate").asc()],
                   TOP_SUGGESTIONS, partition_by=["user"])
    return ranked.select("user", "rank", "candidate", "mutual")


def friend_suggestions_hub_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat suggestions linked only by users listing at most 1000 others."""
    return G.suggestions(edges(spark, tables_dir), max_linker_degree=HUB_CAP)


def friend_suggestions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user seen as owner or friend: map of suggested candidate to linking users."""
    lines = friend_lines(spark, tables_dir)
    e = G.edges_from_lists(lines)
    return G.suggestions_by_user(e, G.all_users(e, G.owners_of(lines)))


def common_friends_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutual friends of every connected pair ``a < b``."""
    return G.common_friends(edges(spark, tables_dir))


def triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of pairwise-connected triples of users."""
    return G.triangle_count(edges(spark, tables_dir))


def one_sided_friendships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges whose reverse is missing, and whether the listed user owns a valid line."""
    lines = friend_lines(spark, tables_dir)
    e = G.edges_from_lists(lines)
    reverse = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    one_sided = e.join(reverse, ["src", "dst"], "left_anti")
    owners = G.owners_of(lines).select(F.col("user").alias("dst"), F.lit(True).alias("_owner"))
    return one_sided.join(owners, "dst", "left").select(
        "src", "dst", F.coalesce("_owner", F.lit(False)).alias("dst_has_list"))


def friend_count_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: list size, how many list them, and how many of those both ways."""
    lines = friend_lines(spark, tables_dir)
    e = G.edges_from_lists(lines)
    both = G.undirected_pairs(e).where("both")
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    contributions = (
        e.select(F.col("src").alias("user"), one.alias("listed"), zero.alias("listed_by"), zero.alias("mutual"))
        .unionByName(e.select(F.col("dst").alias("user"), zero.alias("listed"), one.alias("listed_by"), zero.alias("mutual")))
        .unionByName(both.select(F.col("a").alias("user"), zero.alias("listed"), zero.alias("listed_by"), one.alias("mutual")))
        .unionByName(both.select(F.col("b").alias("user"), zero.alias("listed"), zero.alias("listed_by"), one.alias("mutual")))
        .unionByName(G.owners_of(lines).select("user", zero.alias("listed"), zero.alias("listed_by"), zero.alias("mutual")))
    )
    return contributions.groupBy("user").agg(*[F.sum(c).alias(c) for c in ("listed", "listed_by", "mutual")])


def two_hop_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner with two or more friends: degree and the ordered pairs its list links."""
    return G.wedge_sizes(edges(spark, tables_dir))


def two_hop_pair_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct friend-of-friend pairs, and the exact wedge total."""
    return G.two_hop_pair_estimate(edges(spark, tables_dir))


def suggestion_reciprocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggestions that hold in both directions, each pair ``a < b`` once with its mutual friends counted."""
    return G.mutual_suggestions(edges(spark, tables_dir))


def friend_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The separate network each user belongs to, named by its smallest id, and its size."""
    lines = friend_lines(spark, tables_dir)
    e = G.edges_from_lists(lines)
    return G.networks(e, G.all_users(e, G.owners_of(lines)))


def backtest(lines: DataFrame, table: DataFrame) -> DataFrame:
    """How often suggestions from early lists came true, by number of mutual friends.

    ``lines`` are valid lists of the line table ``table``; those that landed nearer to the
    table's first file than to its last are early.
    """
    landed = F.unix_micros("landed_at")
    first, last = table.agg(F.min(landed), F.max(landed)).first()
    early = lines.where(landed - F.lit(first) < F.lit(last) - landed)
    return G.suggestion_hits(G.edges_from_lists(early), G.edges_from_lists(lines))


def suggestion_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit rate of suggestions made from the earlier half of the files, by number of mutual friends."""
    return backtest(friend_lines(spark, tables_dir), read_named_lines(spark, tables_dir, "friend_lists"))


def friend_influence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every user over who lists whom."""
    lines = friend_lines(spark, tables_dir)
    e = G.edges_from_lists(lines).checkpoint()
    return G.influence(e, G.all_users(e, G.owners_of(lines)))


def friend_cores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep inside a dense group of friends each user sits."""
    lines = friend_lines(spark, tables_dir)
    e = G.edges_from_lists(lines).checkpoint()
    return G.cores(e, G.all_users(e, G.owners_of(lines)))
