"""Queries over the string-id contact graph (``contact_lists``, lines ``user,f1 f2``).

Handles are compared exactly (case and code points); arrays are in code-point order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph as G
from quarry.operators.ordering import top_k
from quarry.sources.adjacency import list_rejects, parse_contact_lines, valid_lists
from quarry.sources.lines import read_named_lines

TOP_PAIRS = 10


def contact_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact lines that have an owner: ``line_id, path, landed_at, owner, friends``."""
    return valid_lists(parse_contact_lines(read_named_lines(spark, tables_dir, "contact_lists")))


def contact_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user, friends``: one row per owner, union of its lines without itself."""
    return G.adjacency(contact_lines(spark, tables_dir))


def contact_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact lines without an owner (null, blank or empty owner)."""
    return list_rejects(parse_contact_lines(read_named_lines(spark, tables_dir, "contact_lists")))


def contact_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct directed contact edges ``src, dst``."""
    return G.edges_from_lists(contact_lines(spark, tables_dir))


def common_friends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutual contacts of every connected pair ``a < b``."""
    return G.common_friends(contact_edges(spark, tables_dir))


def contact_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contact user: map of suggested handle to the users linking them."""
    lines = contact_lines(spark, tables_dir)
    e = G.edges_from_lists(lines)
    return G.suggestions_by_user(e, G.all_users(e, G.owners_of(lines)))


def top_mutual_contact_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten connected pairs with the most mutual contacts."""
    pairs = G.common_friend_counts(contact_edges(spark, tables_dir))
    ranked = top_k(pairs, [F.col("mutual").desc(), F.col("a").asc(), F.col("b").asc()], TOP_PAIRS)
    return ranked.select("rank", "a", "b", "mutual")
