"""Exact duplicates by sorting content.

Texts without their white space are range-partitioned between sampled splitters and
sorted, so that equal texts lie next to each other and are compared in full with their
neighbours. The splitters are short (the first characters and a hash of the text), which
keeps the sample small however long the texts are. A text with very many copies is dealt
to several ranges by the hash of the document id, and its few partial groups are merged
afterwards. All steps are built-in DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.scratch import written

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# a text is split when it has more copies than this, or than one in SPLIT_SHARE of all rows
SPLIT_COPIES = 100
SPLIT_SHARE = 100_000


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """The row that stands for each document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical without white space; a null text equals an
    empty one. Of equal texts the one with the most characters in its original form stays,
    then the smallest id (null ids last). One row for each input row; of repeated rows
    exactly one is kept. ``text_sha256`` is taken of the text without white space.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.length(text).alias("n_chars"), F.regexp_replace(text, WHITE_SPACE, "").alias("body"))
    rows = rows.withColumn("hash", F.xxhash64("body"))

    # at most SPLIT_SHARE texts can have this many copies, so this side is always small
    most = max(SPLIT_COPIES, docs.count() // SPLIT_SHARE)
    frequent = written(rows.groupBy("hash").agg(F.count("*").alias("copies")).where(F.col("copies") > most), "copies")
    dealt = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("copies") / most)).alias("deal")
    rows = (rows.join(F.broadcast(frequent), "hash", "left")
            .select("doc_id", "n_chars", "body", "hash", F.substring("body", 1, 16).alias("head"), dealt))

    equal = Window.partitionBy("head", "hash", "deal", "body").orderBy(F.desc("n_chars"), F.asc_nulls_last("doc_id"))
    group = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sorted_rows = rows.repartitionByRange("head", "hash", "deal").select(
        "doc_id", "deal", F.sha2("body", 256).alias("text_sha256"), F.row_number().over(equal).alias("place"),
        F.first("doc_id").over(group).alias("first_id"), F.first("n_chars").over(group).alias("first_chars"),
        F.count("*").over(group).alias("size"))
    sorted_rows = written(sorted_rows, "sorted")

    # the partial groups of the texts that were dealt out
    best = F.min(F.struct(-F.col("first_chars"), F.col("first_id").isNull(), F.col("first_id").alias("id")))
    merged = (sorted_rows.where("deal is not null and place = 1").groupBy("text_sha256")
              .agg(best["id"].alias("merged_id"), F.sum("size").alias("merged_size")))
    whole = F.col("merged_size").isNull()
    keep_id = F.when(whole, F.col("first_id")).otherwise(F.col("merged_id"))
    return sorted_rows.join(F.broadcast(merged), "text_sha256", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("merged_size", "size").alias("group_size"),
        ((F.col("place") == 1) & F.col("first_id").eqNullSafe(keep_id)).alias("kept"), "text_sha256")
