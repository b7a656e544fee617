"""Benchmark items inside training documents, by MinHash containment.

A short test item inside a long document has almost no Jaccard similarity with it, so the
items are sketched, not the documents: each item keeps its smallest shingle hashes, and a
document that contains enough of the item must hold at least one of them. How many are
kept depends on the size class of the item; the number is chosen so that this always
holds, not just probably. Candidates are then confirmed by counting shingles exactly.
Words are runs of letters, marks and digits, without regard to case; in scripts written
without spaces, each character is a word. Items of fewer words than a shingle are looked
for as a whole. All steps are built-in DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.scratch import written

SHINGLE_WORDS = 5
NOT_WORD = r"[^\p{L}\p{M}\p{N}]+"
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def _words(table: DataFrame, *keep: str) -> DataFrame:
    text = F.regexp_replace(F.lower("text"), UNSPACED, " $1 ")
    return table.select(*keep, F.array_remove(F.split(text, NOT_WORD), "").alias("words"))


def _shingles(make, width: int) -> Column:
    """``make`` applied to the place of every run of ``width`` words of ``words``; none if there are too few words."""
    last = F.size("words") - width
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda at: make(at, width)))


def _hashed(at: Column, width: int) -> Column:
    return F.xxhash64(*[F.get("words", at + k) for k in range(width)])


def _spelled(at: Column, width: int) -> Column:
    return F.concat_ws(" ", F.slice("words", at + 1, width))


def _of_item(make) -> Column:
    """The shingles of an item, or its few words as a whole."""
    short = [F.when(F.size("words") == n, _shingles(make, n)) for n in range(1, SHINGLE_WORDS)]
    return F.coalesce(_shingles(make, SHINGLE_WORDS), *short)


def _of_document(make, widths: list[int]) -> Column:
    """All runs of words that are as long as some item's shingles."""
    kinds = [_shingles(make, n) for n in widths]
    return kinds[0] if len(kinds) == 1 else F.flatten(F.array_compact(F.array(*kinds)))


def contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``n_item``, ``n_shared``, ``containment``.

    A row for each pair where the document holds at least ``threshold`` of the distinct
    shingles (``SHINGLE_WORDS`` words) of the item; clean documents have no row. An item with
    fewer words has one shingle, the whole of it. Items and documents without words match nothing. Rows that share a ``doc_id``
    count as one document, equal rows of ``benchmark`` as one item.
    """
    items = _words(benchmark.select("item_id", "text").distinct(), "item_id").withColumn(
        "item", F.xxhash64("item_id", "words"))
    hashes = items.select("item", F.array_sort(F.array_distinct(_of_item(_hashed))).alias("hashes"))
    n = F.size("hashes")
    largest = F.pow(2, F.ceil(F.log2(n + 1))) - 1  # of the item's size class
    kept = F.least(n, (F.floor(largest * (1 - threshold) + 1e-9) + 1).cast("int"))
    sketches = written(hashes.where(n > 0).select("item", F.explode(F.slice("hashes", 1, kept)).alias("hash")), "sketches")

    # the lengths that shingles of items have: five at most
    widths = sorted(r[0] for r in items.where(F.size("words") > 0).select(F.least(F.lit(SHINGLE_WORDS), F.size("words"))).distinct().collect())
    widths = widths or [SHINGLE_WORDS]
    found = (_words(docs, "doc_id").select("doc_id", F.explode(_of_document(_hashed, widths)).alias("hash"))
             .join(sketches, "hash").select("doc_id", "item").distinct())
    found = written(found, "contamination-candidates")

    of_items = items.select("item", "item_id", F.array_distinct(_of_item(_spelled)).alias("shingles"))
    of_items = written(of_items.select("item", "item_id", F.size("shingles").alias("n_item"),
                                       F.explode("shingles").alias("shingle")), "item-shingles")
    suspects = docs.select("doc_id", "text").alias("d").join(
        found.select("doc_id").distinct().alias("f"), F.expr("d.doc_id <=> f.doc_id"), "left_semi")
    shared = (_words(suspects, "doc_id").select("doc_id", F.explode(F.array_distinct(_of_document(_spelled, widths))).alias("shingle"))
              .join(of_items, "shingle").groupBy("doc_id", "item", "item_id", "n_item")
              .agg(F.count_distinct("shingle").alias("n_shared"))
              .where(F.col("n_shared") >= threshold * F.col("n_item") - 1e-9))
    return (shared.alias("s").join(found.alias("f"), F.expr("s.doc_id <=> f.doc_id AND s.item = f.item"), "left_semi")
            .select("doc_id", "item_id", "n_item", "n_shared", (F.col("n_shared") / F.col("n_item")).alias("containment")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents, all columns kept, that hold no benchmark item."""
    found = written(contaminated(docs, benchmark, threshold).select("doc_id").distinct(), "contaminated")
    return docs.alias("d").join(found.alias("f"), F.expr("d.doc_id <=> f.doc_id"), "left_anti")
