"""Mixing sources to target weights.

Sources get shares of the mix by weight, none more than a set multiple of its own size.
Targets are turned into whole words by Sainte-Laguë apportionment (each next word goes to
the highest quotient ``target / (2 * words + 1)``), first among sources and then among the
shards of a source; what a full shard cannot take goes to the others. A source has about as
many shards as documents in each shard. Each shard lines its documents up in a seeded order
and takes the leading words of that line, running through it again where a source is taken
more than once.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.scratch import written

WORD = r"[^\x20\x09-\x0D]+"


def capped_targets(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Shares of ``total`` by weight, none above ``most * size``; the excess is shared anew by weight."""
    targets, open_ = np.zeros(len(sizes)), sizes > 0
    caps = most * sizes
    while open_.any():
        left = total - targets[~open_].sum()
        targets[open_] = left * weights[open_] / weights[open_].sum()
        above = open_ & (targets > caps)
        if not above.any():
            break
        targets[above] = caps[above]
        open_ &= ~above
    return targets


def sainte_lague(votes: np.ndarray, seats: int, room: np.ndarray | None = None) -> np.ndarray:
    """Seats handed out one by one to the highest ``votes / (2 * won + 1)``, the first of equals winning.

    None wins more than its ``room``; once all are full, the seats left over stay free.
    """
    votes = np.asarray(votes, float)
    room = np.full(len(votes), max(seats, 0)) if room is None else np.asarray(room, np.int64)
    won = np.zeros(len(votes), np.int64)
    if seats <= 0 or not votes.sum() > 0:
        return won
    sure = seats - len(votes) / 2
    if sure > 0:  # rounding by this divisor gives out most seats at once, and never too many
        won = np.floor(votes / (votes.sum() / sure) + 0.5 - 1e-9).astype(np.int64).clip(0, room)
    queue = [(-v / (2 * w + 1), k) for k, (v, w) in enumerate(zip(votes, won)) if v > 0 and w < room[k]]
    heapq.heapify(queue)
    for _ in range(seats - int(won.sum())):
        if not queue:
            break
        k = queue[0][1]
        won[k] += 1
        if won[k] < room[k]:
            heapq.heapreplace(queue, (-votes[k] / (2 * won[k] + 1), k))
        else:
            heapq.heappop(queue)
    return won


def mix_sources(docs: DataFrame, share: float = 1.5, weights: Sequence[float] = (5, 2, 1), most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """How much of each document the mix takes: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``.

    Sizes are words. Sources in code point order, the missing one last, weigh ``weights``
    in turn and share ``share`` times all words; a target stops at ``most`` times its
    source's size. ``taken`` counts the words of a document that the mix takes, repeats
    included, and never exceeds ``most`` times its size rounded up to whole passes. One row
    for each input row; a null or empty text has size 0 and nothing is taken from it.
    The same input gives the same mix.
    """
    sizes = written(docs.select("doc_id", "source", F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")), "sizes")
    # fine enough for the shards of a source that holds all documents; those of a smaller one join several buckets
    buckets = max(1, math.isqrt(sizes.count()))
    sizes = sizes.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(buckets)))
    per_bucket = written(sizes.groupBy("source", "bucket").agg(
        F.sum("size").alias("bucket_size"), F.count("*").alias("documents")), "buckets")

    def source_quotas(sources: pd.DataFrame) -> pd.DataFrame:
        known = sources[sources["source"].notna()].sort_values("source")
        sources = pd.concat([known, sources[sources["source"].isna()]])
        size = sources["source_size"].to_numpy(float)
        weight = np.resize(np.asarray(weights, float), len(sources))
        target = capped_targets(size, weight, share * size.sum(), most)
        words = sainte_lague(target, round(target.sum()), np.ceil(most * size))
        return sources[["source", "source_size"]].assign(target=target, words=words)

    def shard_quotas(bucket: pd.DataFrame) -> pd.DataFrame:
        # as many shards as documents in a shard: neither side outgrows a task, and no shard is a lone document
        bucket = bucket.assign(shard=bucket["bucket"] % math.isqrt(int(bucket["documents"].sum())))
        size = bucket.groupby("shard")["bucket_size"].sum()
        quota = pd.Series(sainte_lague(size, int(bucket["words"].iloc[0]), np.ceil(most * size)), size.index)
        return bucket[["source", "bucket", "shard", "source_size", "target"]].assign(
            shard_size=bucket["shard"].map(size), quota=bucket["shard"].map(quota))

    # one row for each source, then one for each bucket of one source
    sources = (per_bucket.groupBy("source").agg(F.sum("bucket_size").alias("source_size")).groupBy(F.lit(True))
               .applyInPandas(source_quotas, "source string, source_size long, target double, words long"))
    s = sources.alias("s")
    quotas = (per_bucket.alias("p").join(s, F.expr("p.source <=> s.source"))
              .select("p.*", "source_size", "target", "words").groupBy("source")
              .applyInPandas(shard_quotas, "source string, bucket long, shard long, source_size long, target double,"
                                           " shard_size long, quota long"))
    dealt = (sizes.alias("d").join(written(quotas, "quotas").alias("q"), F.expr(
                 "d.source <=> q.source AND d.bucket = q.bucket"))
             .select("d.*", "shard", "source_size", "target", "shard_size", "quota"))
    line = (Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = dealt.withColumn("before", F.sum("size").over(line) - F.col("size"))
    passes = F.expr("CASE WHEN shard_size > 0 THEN quota DIV shard_size ELSE 0 END")
    rest = F.col("quota") - passes * F.col("shard_size") - F.col("before")
    return placed.select("doc_id", "size", "source_size", "target",
                         (passes * F.col("size") + F.greatest(F.lit(0), F.least(rest, "size"))).alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The documents of the mix: each as often as ``mix_sources`` takes its text, in whole copies.

    Keeps all columns. A text that is taken in part gets one more copy with a seeded chance
    equal to that part, so that sources of a single document also meet their targets
    together. Rows that share an id are repeated alike.
    """
    chance = F.pmod(F.xxhash64(F.lit(seed + 2), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    copies = written(mix_sources(docs, seed=seed, **options).where("size > 0").groupBy("doc_id").agg(
        F.max(F.floor(F.col("taken") / F.col("size") + chance).cast("int")).alias("copies")).where("copies > 0"), "copies")
    joined = docs.alias("d").join(copies.hint("merge").alias("c"), F.expr("d.doc_id <=> c.doc_id"))
    copy = "_".join(["copy", *docs.columns])  # longer than the name of any column
    return joined.select("d.*", F.explode(F.sequence(F.lit(1), "c.copies")).alias(copy)).drop(copy)
