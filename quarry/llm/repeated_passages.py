"""Passages that an earlier document already holds, by relative parsing.

Each document is parsed against the reference blocks of all documents before it. Blocks
are cut where the text itself says so: every window of ``WINDOW_WORDS`` words belongs to
the anchor with the smallest hash among its short word runs, and neighbouring windows with
the same anchor form one block. The index leads from each block to the earliest document
that holds it, and to its place there. The parse is greedy: a factor starts at the first
block that an earlier document holds and goes on for as long as the words that follow
stand in the same order in that document; all words of a factor are repeated. Only where factors
end, that is in blocks whose anchor also occurs with other words around it, are the
windows looked up one by one. Every window lies in exactly one block and equal windows
have equal anchors, so no repeat is missed, and a passage shared by many documents is
never compared pair by pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.scratch import written
from quarry.llm.word_hashes import RunHashes, word_hashes

WINDOW_WORDS = 50
ANCHOR_WORDS = 10

_PARSED = ("key long, doc_id long, n_words long, sha256 string,"
           " blocks array<struct<anchor:long,block:long,first:int,windows:int>>")
_FACTOR = {"first": pa.int32(), "words": pa.int32(), "source_id": pa.int64(), "source_first": pa.int32()}
_FACTORED = pa.schema({
    "key": pa.int64(), "doc_id": pa.int64(), "open": pa.list_(pa.struct({"first": pa.int32(), "windows": pa.int32()})),
    "factors": pa.list_(pa.struct(_FACTOR))})


def _sliding_min(values: np.ndarray, n: int) -> np.ndarray:
    """The minimum of every ``n`` neighbours."""
    size = 1
    while 2 * size <= n:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = n - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchors(runs: RunHashes) -> np.ndarray:
    """The anchor of every window, empty for texts shorter than a window."""
    if len(runs.sums) <= WINDOW_WORDS:
        return np.zeros(0, np.uint64)
    return _sliding_min(runs.all(ANCHOR_WORDS), WINDOW_WORDS - ANCHOR_WORDS + 1)


def _blocks(text: str) -> dict[str, np.ndarray]:
    runs = RunHashes(word_hashes(text))
    anchor = anchors(runs)
    first = np.flatnonzero(np.diff(anchor, prepend=anchor[:1] + np.uint64(1)))
    windows = np.diff(np.append(first, len(anchor)))
    return {"anchor": anchor[first].view(np.int64), "block": runs.of(first, first + windows + WINDOW_WORDS - 1).view(
        np.int64), "first": first.astype(np.int32), "windows": windows.astype(np.int32)}


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        words = [t.encode().split() for t in texts]
        blocks = [_blocks(t) for t in texts]
        ends = np.cumsum([0, *(len(b["first"]) for b in blocks)]).astype(np.int32)
        names = ["anchor", "block", "first", "windows"]
        flat = pa.StructArray.from_arrays([pa.array(np.concatenate([b[n] for b in blocks])) for n in names], names)
        yield pa.RecordBatch.from_arrays([
            batch.column("key"), batch.column("doc_id"), pa.array([len(w) for w in words], pa.int64()),
            pa.array([_digest(w) for w in words]), pa.ListArray.from_arrays(pa.array(ends), flat),
        ], ["key", "doc_id", "n_words", "sha256", "blocks"])


def _greedy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the blocks of a document that follow each other in their source too into factors."""
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            row["factors"] = factors = []
            for b in sorted(row.pop("known"), key=lambda b: b["first"]):
                end, last = b["first"] + b["windows"] + WINDOW_WORDS - 1, factors[-1] if factors else None
                if (last and b["source_id"] == last["source_id"] and b["first"] <= last["first"] + last["words"]
                        and b["first"] - last["first"] == b["source_first"] - last["source_first"]):
                    last["words"] = max(last["words"], end - last["first"])
                else:
                    factors.append({"first": b["first"], "words": end - b["first"], "source_id": b["source_id"],
                                    "source_first": b["source_first"]})
        yield pa.RecordBatch.from_pylist(rows, schema=_FACTORED)


def _window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each window of the blocks that are to be looked up window by window."""
    for batch in batches:
        for row in batch.to_pylist():
            if not row["open"]:
                continue
            runs = RunHashes(word_hashes(row["text"]))
            at = np.concatenate([np.arange(r["first"], r["first"] + r["windows"]) for r in row["open"]])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(at), row["key"])), pa.array([row["doc_id"]] * len(at), pa.int64()),
                pa.array(anchors(runs)[at].view(np.int64)), pa.array(runs.of(at, at + WINDOW_WORDS).view(np.int64)),
                pa.array(at.astype(np.int32)),
            ], ["key", "doc_id", "anchor", "window", "first"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            words = row["text"].encode().split()
            edges = np.zeros(len(words) + 1, np.int64)
            for r in row["factors"]:
                edges[r["first"]] += 1
                edges[r["first"] + r["words"]] -= 1
            at = np.array(row["found"] or (), np.int64)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + WINDOW_WORDS, -1)
            kept = [w for w, covered in zip(words, np.cumsum(edges)) if not covered]
            out.append((row["doc_id"], len(words), len(words) - len(kept), _digest(kept)))
        ids, n, removed, digests = zip(*out) if out else ((),) * 4
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(n, pa.int64()), pa.array(
            removed, pa.int64()), pa.array(digests, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc_id, text, key``: rows that repeat an id with another text are told apart by the key."""
    text = F.coalesce("text", F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text).withColumn("key", F.xxhash64("doc_id", "text"))


def _factored(parsed: DataFrame) -> DataFrame:
    """``key, doc_id, open, factors`` of documents with factors, or with blocks to be looked up by window."""
    blocks = parsed.select("key", "doc_id", F.explode("blocks").alias("b")).select("key", "doc_id", "b.*")

    # the earliest document of each block with its place there, and how many different blocks an anchor has
    earliest = written(blocks.groupBy("anchor", "block").agg(
        F.min("doc_id").alias("source_id"), F.min_by("first", "doc_id").alias("source_first"), F.count("*").alias("times")), "blocks")
    several = written(earliest.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select(
        "anchor", F.lit(True).alias("several")), "anchors")
    index = written(earliest.join(several, "anchor", "left").where("times > 1 OR several").drop("times"), "shared-blocks")

    states = blocks.join(index, ["anchor", "block"]).withColumn("known", F.coalesce(F.expr("source_id < doc_id"), F.lit(False)))
    states = states.where("known OR several").groupBy("key").agg(
        F.first("doc_id").alias("doc_id"),
        F.collect_list(F.when(~F.col("known"), F.struct("first", "windows"))).alias("open"),
        F.collect_list(F.when(F.col("known"), F.struct("first", "windows", "source_id", "source_first"))).alias("known"))
    return written(states.mapInArrow(_greedy, "key long, doc_id long, open array<struct<first:int,windows:int>>,"
                                     " factors array<struct<first:int,words:int,source_id:long,source_first:int>>"), "factors")


def copied_spans(docs: DataFrame) -> DataFrame:
    """Where text was copied from: ``doc_id``, ``first``, ``words``, ``source_id``, ``source_first``.

    One row for each factor: ``words`` words of the document from word ``first`` (counted from
    0) also stand in the earlier document ``source_id`` from word ``source_first``. Spans
    are made of whole blocks, so a copy can reach some words further than its span. Rows that
    repeat an id and text count once; null, empty and short texts and rows without an id have
    no spans.
    """
    return _factored(written(_keyed(docs).mapInArrow(_parse, _PARSED), "parsed")).select("doc_id", F.inline("factors"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """What is left of each document: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256``.

    A word is removed when a window of ``WINDOW_WORDS`` words around it also starts in a
    document with a smaller id. Windows are judged on the texts as given, so a repeat of a
    repeat is found too; repeats inside one document stay. One row for each input row; a
    null or empty text has no words. Rows without an id keep all their words and take
    none from others.
    """
    docs = _keyed(docs)
    parsed = written(docs.mapInArrow(_parse, _PARSED), "parsed")
    states = _factored(parsed).drop("doc_id")
    touched = written(docs.join(states, "key"), "touched")

    windows = written(touched.select("key", "doc_id", "text", "open").mapInArrow(
        _window_hashes, "key long, doc_id long, anchor long, window long, first int"), "windows")
    repeats = written(windows.groupBy("anchor", "window").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).where("earliest < latest"), "repeats")
    found = written(windows.join(repeats, ["anchor", "window"]).where("earliest < doc_id")
                    .groupBy("key").agg(F.collect_set("first").alias("found")), "found")

    changed = touched.join(found, "key", "left").select("doc_id", "text", "factors", "found").mapInArrow(
        _remove, "doc_id long, n_words long, n_removed long, kept_sha256 string")
    same = parsed.join(states.select("key"), "key", "left_anti").select(
        "doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), F.col("sha256").alias("kept_sha256"))
    return changed.unionByName(same)
