"""Queries over corpus cells (``corpus_lines``): physical lines, bigram occurrences,
counts, marginals, relative frequencies, next-word tables and approximate statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import tokens
from quarry.operators import bigrams as B
from quarry.operators.ordering import top_k
from quarry.sources.corpus import collection_of, split_physical_lines
from quarry.sources.lines import read_named_lines

TOP_FOLLOWERS = 10
TOP_PAIRS = 10
FREQUENT_SUPPORT = 0.0001
# log-likelihood ratio that chance exceeds in one of 1,000 cases
SIGNIFICANT = 10.83
# log2 of the HyperLogLog sketch size: 2^18 registers give a relative standard error of
# about 0.2%, so a 2% bound is ten errors away
SKETCH_LG_K = 18


def physical(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_physical_lines(read_named_lines(spark, tables_dir, "corpus_lines"))


def occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bigram_occurrences(physical(spark, tables_dir))


def counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bigram_counts(occurrences(spark, tables_dir))


def corpus_physical_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells cut at line feeds: ``line_id, path, line_no, sub_no, text``."""
    return physical(spark, tables_dir)


def corpus_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bigram occurrence: ``line_id, sub_no, pos, w1, w2``."""
    return occurrences(spark, tables_dir)


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``w1, w2, n`` over the whole corpus."""
    return counts(spark, tables_dir)


def bigram_marginals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``w1, total``: bigram occurrences starting with each token."""
    return B.bigram_marginals(counts(spark, tables_dir))


def bigram_relative_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``w1, w2, n, total, rel_freq`` with ``rel_freq = n / total``."""
    return B.relative_frequency(counts(spark, tables_dir))


def counts_by_collection(physical_lines: DataFrame) -> DataFrame:
    """``collection, w1, w2, n``."""
    phys = physical_lines.withColumn("collection", collection_of(F.col("path")))
    return B.bigram_counts(B.bigram_occurrences(phys, keep=("collection",)), by=("collection",))


def bigram_relative_frequency_by_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative frequencies computed separately inside each corpus collection."""
    return B.relative_frequency(counts_by_collection(physical(spark, tables_dir)), by=("collection",))


def bigram_collection_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each bigram's relative frequency in a collection differs from the whole corpus."""
    return B.drift(counts_by_collection(physical(spark, tables_dir)).checkpoint(), "collection")


def next_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per token, its most frequent follower (ties by code point) with its share."""
    best = B.top_followers(counts(spark, tables_dir), 1)
    return best.select("w1", "w2", "n", "total", "rel_freq")


def top_next_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per token, its ten most frequent followers with rank and share."""
    ranked = B.top_followers(counts(spark, tables_dir), TOP_FOLLOWERS)
    return ranked.select("w1", "rank", "w2", "n", "rel_freq")


def top_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent pairs with their share of all occurrences."""
    c = counts(spark, tables_dir)
    total = c.agg(F.sum("n")).scalar()
    ranked = top_k(c, [F.col("n").desc(), F.col("w1").asc(), F.col("w2").asc()], TOP_PAIRS)
    return ranked.select("rank", "w1", "w2", "n", (F.col("n") / total).alias("share"))


def frequent_bigrams_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs holding at least one in ten thousand of all bigram occurrences.

    Counts here are exact, which meets any error bound; ``n_est`` names the column as
    an estimate so callers may swap in a sketch.
    """
    return B.frequent_pairs(counts(spark, tables_dir), FREQUENT_SUPPORT).select("w1", "w2", F.col("n").alias("n_est"))


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word pairs that stand together significantly more often than chance (0.1% level)."""
    return B.collocations(counts(spark, tables_dir).checkpoint(), SIGNIFICANT)


def distinct_tokens_by_collection_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection: estimated distinct tokens and exact token occurrences.

    The estimate merges one HyperLogLog sketch per task and collection, so no token is
    shuffled.
    """
    phys = physical(spark, tables_dir).select(collection_of(F.col("path")).alias("collection"), "text")
    toks = phys.select("collection", F.explode(tokens(F.col("text"))).alias("token"))
    return toks.groupBy("collection").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("token", SKETCH_LG_K)).cast("long").alias("distinct_tokens"),
        F.count(F.lit(1)).alias("tokens"),
    )


def document_index(lines: DataFrame) -> DataFrame:
    """``token, path, n, documents, weight``: the documents that hold each token, and what it says about them.

    ``weight`` is ``n * ln(D / documents)`` over the ``D`` documents that hold any token. Null cells are skipped.
    """
    found = lines.select("path", F.explode(tokens("line")).alias("token")).groupBy("token", "path").agg(F.count("*").alias("n")).checkpoint()
    # checkpointed, so that the join has an exchange of its own, which can split a token found everywhere
    holders = found.groupBy("token").agg(F.count("*").alias("documents")).checkpoint()
    total = found.select("path").distinct().count()
    return found.join(holders, "token").select(
        "token", "path", "n", "documents", (F.col("n") * F.ln(F.lit(total) / F.col("documents"))).alias("weight"))


def document_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A search index of the corpus: every token with its documents, counts and weights."""
    return document_index(read_named_lines(spark, tables_dir, "corpus_lines"))
