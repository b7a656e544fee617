"""Bigram statistics over physical text lines.

Tokens are maximal runs of non-white-space characters, kept exactly (case, punctuation,
no-break spaces). A bigram is two adjacent tokens of one physical line. Counting is a
partial-then-final aggregate on ``(w1, w2)``, so a very common pair is combined inside
each map task before any exchange. Totals of first words are partial aggregates too, and
a first word with very many followers is spread over several tasks when it meets its total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import tokens
from quarry.operators.ordering import top_k

# groups that the followers of one first word are dealt to
FOLLOWER_DEALS = 32


def bigram_occurrences(physical: DataFrame, keep: tuple[str, ...] = ("line_id", "sub_no")) -> DataFrame:
    """One row per bigram occurrence: ``*keep, pos, w1, w2`` (``pos`` = w1's 1-based place).

    ``physical`` has a ``text`` column holding one physical line per row.
    """
    toks = physical.select(*keep, tokens(F.col("text")).alias("_t")).where(F.size("_t") >= 2)
    last = F.size("_t") - 1
    pairs = F.arrays_zip(F.slice("_t", 1, last).alias("w1"), F.slice("_t", 2, last).alias("w2"))
    return toks.select(*keep, F.posexplode(pairs).alias("_i", "_pair")).select(
        *keep, (F.col("_i") + 1).cast("int").alias("pos"), "_pair.w1", "_pair.w2"
    )


def bigram_counts(occurrences: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``*by, w1, w2, n``: occurrences of every distinct pair."""
    return occurrences.groupBy(*by, "w1", "w2").agg(F.count(F.lit(1)).alias("n"))


def add_counts(parts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``*by, w1, w2, n``: partial counts of the same pairs (from separate batches) summed."""
    return parts.groupBy(*by, "w1", "w2").agg(F.sum("n").cast("long").alias("n"))


def bigram_marginals(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``*by, w1, total``: number of bigram occurrences starting with each word."""
    return counts.groupBy(*by, "w1").agg(F.sum("n").alias("total"))


def relative_frequency(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``*by, w1, w2, n, total, rel_freq``, with ``rel_freq = n / total``.

    The followers of each first word are dealt to ``FOLLOWER_DEALS`` groups, and its total
    is sent to each of them, so a word that starts most pairs is spread over many tasks.
    """
    totals = bigram_marginals(counts, by).withColumn("_deal", F.explode(F.sequence(F.lit(0), F.lit(FOLLOWER_DEALS - 1))))
    dealt = counts.withColumn("_deal", F.pmod(F.xxhash64("w2"), F.lit(FOLLOWER_DEALS)).cast("int"))
    return with_share(dealt.join(totals, [*by, "w1", "_deal"]).select(*by, "w1", "w2", "n", "total"))


def drift(counts: DataFrame, by: str) -> DataFrame:
    """How far relative frequencies inside each ``by`` differ from the whole, also for pairs missing there.

    ``by, w1, w2, n, total, rel_freq, corpus_rel_freq, drift``: for each first word of a
    group, a row for every word that follows it anywhere. ``counts`` has ``by, w1, w2, n``.
    """
    overall = relative_frequency(add_counts(counts)).select(
        "w1", "w2", F.col("rel_freq").alias("corpus_rel_freq"), F.pmod(F.xxhash64("w2"), F.lit(FOLLOWER_DEALS)).cast("int").alias("_deal"))
    totals = bigram_marginals(counts, (by,)).withColumn("_deal", F.explode(F.sequence(F.lit(0), F.lit(FOLLOWER_DEALS - 1))))
    rows = overall.join(totals, ["w1", "_deal"]).join(counts, [by, "w1", "w2"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return with_share(rows).select(by, "w1", "w2", "n", "total", "rel_freq", "corpus_rel_freq",
                                   (F.col("rel_freq") - F.col("corpus_rel_freq")).alias("drift"))


def with_share(totalled: DataFrame) -> DataFrame:
    """Adds ``rel_freq = n / total``."""
    return totalled.withColumn("rel_freq", F.col("n") / F.col("total"))


def top_followers(counts: DataFrame, k: int) -> DataFrame:
    """For each ``w1``, its ``k`` most frequent ``w2`` (ties by ``w2``), with ``rank``, ``total`` and ``rel_freq``.

    The followers are ranked first, so only ``k`` rows of a word meet its total.
    """
    best = top_k(counts, [F.col("n").desc(), F.col("w2").asc()], k, partition_by=["w1"])
    return with_share(best.join(bigram_marginals(counts), "w1"))


def collocations(counts: DataFrame, least: float) -> DataFrame:
    """``w1, w2, n, expected, score``: pairs more frequent than chance, by log-likelihood ratio.

    ``expected`` is the count if second words did not depend on first ones; pairs with a
    higher count and a ``score`` of at least ``least`` are kept. Both words' totals are sent
    to several groups of pairs, so a very common word is spread over many tasks.
    """
    deals = F.explode(F.sequence(F.lit(0), F.lit(FOLLOWER_DEALS - 1))).alias("_deal")
    first = bigram_marginals(counts).select("w1", F.col("total").alias("_r"), deals)
    second = counts.groupBy("w2").agg(F.sum("n").alias("_c")).select("w2", "_c", deals)
    by_w1, by_w2 = (F.pmod(F.xxhash64(word), F.lit(FOLLOWER_DEALS)).cast("int") for word in ("w1", "w2"))
    rows = counts.withColumn("_deal", by_w2).join(first, ["w1", "_deal"]).drop("_deal")
    rows = rows.withColumn("_deal", by_w1).join(second, ["w2", "_deal"])
    rows = rows.withColumn("_all", counts.agg(F.sum("n")).scalar())

    n, r, c, total = (F.col(name).cast("double") for name in ("n", "_r", "_c", "_all"))
    cells = [(n, r, c), (r - n, r, total - c), (c - n, total - r, c), (total - r - c + n, total - r, total - c)]
    gains = [F.when(seen > 0, seen * F.ln(seen * total / (row * column))).otherwise(0.0) for seen, row, column in cells]
    scored = rows.select("w1", "w2", "n", (r * c / total).alias("expected"), (2 * sum(gains[1:], gains[0])).alias("score"))
    return scored.where((F.col("n") > F.col("expected")) & (F.col("score") >= least))


def frequent_pairs(counts: DataFrame, support: float) -> DataFrame:
    """Pairs whose count is at least ``support`` times all bigram occurrences."""
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(support) * total)


__all__ = [
    "bigram_occurrences",
    "bigram_counts",
    "bigram_marginals",
    "relative_frequency",
    "top_followers",
    "collocations",
    "frequent_pairs",
]
