"""Documents drawn by how much they resemble a target corpus.

Texts are described by their words and pairs of neighbouring words, each counted in the
bucket that its CRC-32 falls into. A bucket that is commoner in the target than in the
documents speaks for a text that uses it. Documents are drawn with Gumbel noise added to
the mean of their buckets' gains, which samples without replacement in proportion to
resemblance.

Most of a text consists of few distinct features. The words and pairs that are frequent in
the documents form a head vocabulary, which every worker holds: the CRC state after each
frequent word, and the bucket of each frequent pair. Words of the long tail get their CRC
directly, and the CRC of a rare pair follows from those of its words. The head only saves
time: any choice of it gives the same buckets.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.scratch import written

BUCKETS = 10_000
# a feature of the head is at least this share of all words, so that the head has at most 1 / share words and pairs
HEAD_SHARE = 1 / 100_000
HEAD_BYTES = 64
# words that are counted together when frequent ones are looked for
BLOCK_WORDS = 1 << 20
# CRCs of words that take more bytes are computed byte by byte for each pair
JOINED_BYTES = 32
# bytes of text that are cut into words at a time
SLICE = 1 << 20

_WORD_BYTES = bytearray(b" " * 128 + bytes(range(128, 256)))
for _byte in b"0123456789abcdefghijklmnopqrstuvwxyz":
    _WORD_BYTES[_byte] = _byte
for _byte in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ":
    _WORD_BYTES[_byte] = _byte + 32


def word_runs(text: str) -> Iterator[list[bytes]]:
    """The words of a text, a bounded number at a time: digits, lower-cased letters and all beyond ASCII."""
    data, begin = text.encode().translate(_WORD_BYTES), 0
    while begin < len(data):
        end = data.find(b" ", begin + SLICE)
        end = len(data) if end < 0 else end
        if words := data[begin:end].split():
            yield words
        begin = end


def _zero_bytes() -> np.ndarray:
    """What up to ``JOINED_BYTES`` more bytes do to a CRC-32, by number of bytes, place in the CRC and value of that byte."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = (step >> np.uint32(1)) ^ np.where(step & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    moved = [np.arange(256, dtype=np.uint32)[None] << (8 * np.arange(4, dtype=np.uint32))[:, None]]
    for _ in range(JOINED_BYTES):
        moved.append(step[moved[-1] & np.uint32(255)] ^ (moved[-1] >> np.uint32(8)))
    return np.array(moved)


_MOVED = _zero_bytes()


def joined_crc(first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32s of texts followed by others, from the CRC-32s of both and the bytes of the latter (``JOINED_BYTES`` at most)."""
    for k in range(4):
        second = second ^ _MOVED[size, k, (first >> np.uint32(8 * k)) & np.uint32(255)]
    return second


class FeatureBuckets:
    """The bucket of every word and word pair of a text, from a head vocabulary and direct CRCs."""

    def __init__(self, words: list[bytes] = (), pairs: list[tuple[bytes, bytes]] = ()):
        self.place = {word: k for k, word in enumerate(words)}
        # for each word its CRC, that of the word after a space, and the bytes of the latter; the last column is filled in for others
        self.states = np.column_stack([self._states(words), np.zeros((3, 1), np.uint32)])
        coded = {self.place[a] * len(words) + self.place[b]: zlib.crc32(a + b" " + b) % BUCKETS
                 for a, b in pairs if a in self.place and b in self.place}
        self.pairs = np.array(sorted(coded), np.int64)
        self.pair_buckets = np.array([coded[k] for k in self.pairs.tolist()], np.int64)

    @staticmethod
    def _states(words) -> np.ndarray:
        return np.array([list(map(zlib.crc32, words)), [zlib.crc32(b" " + w) for w in words], [len(w) + 1 for w in words]], np.uint32)

    def of(self, text: str) -> Iterator[np.ndarray]:
        """Buckets of all features, repeats included, in several arrays: first those of words, then of pairs, in turn."""
        before: list[bytes] = []
        for words in word_runs(text):
            words = before + words
            place = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
            states = self.states[:, place]
            tail = np.flatnonzero(place < 0)
            states[:, tail] = self._states([words[k] for k in tail.tolist()])
            yield (states[0, len(before):] % np.uint32(BUCKETS)).astype(np.int64)
            yield self._pairs(words, place, states)
            before = words[-1:]

    def _pairs(self, words: list[bytes], place: np.ndarray, states: np.ndarray) -> np.ndarray:
        first, (second, size) = states[0, :-1], states[1:, 1:]
        buckets = (joined_crc(first, second, np.minimum(size, JOINED_BYTES)) % np.uint32(BUCKETS)).astype(np.int64)
        for k in np.flatnonzero(size > JOINED_BYTES).tolist():
            buckets[k] = zlib.crc32(b" " + words[k + 1], int(first[k])) % BUCKETS
        if len(self.pairs):
            code = np.where((place[:-1] >= 0) & (place[1:] >= 0), place[:-1] * len(self.place) + place[1:], -1)
            at = np.searchsorted(self.pairs, code).clip(max=len(self.pairs) - 1)
            known = self.pairs[at] == code
            buckets[known] = self.pair_buckets[at[known]]
        return buckets


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and pairs that are frequent within a block of texts, with their counts and the words of the block."""
    def counted(words: list[bytes]) -> pa.RecordBatch:
        distinct = list(dict.fromkeys(words))
        place = dict(zip(distinct, range(len(distinct))))
        ids = np.fromiter(map(place.__getitem__, words), np.int64, len(words))
        times = np.bincount(ids, minlength=len(distinct))
        frequent = (times >= HEAD_SHARE * len(words)) & np.array([0 < len(w) <= HEAD_BYTES for w in distinct], bool)
        found = [(distinct[k], b"", int(times[k])) for k in np.flatnonzero(frequent).tolist()]
        # only frequent words make frequent pairs
        codes = (ids[:-1] * len(distinct) + ids[1:])[frequent[ids[:-1]] & frequent[ids[1:]]]
        codes, times = np.unique(codes, return_counts=True)
        often = times >= HEAD_SHARE * len(words)
        found += [(distinct[c // len(distinct)], distinct[c % len(distinct)], n)
                  for c, n in zip(codes[often].tolist(), times[often].tolist())]
        first, second, n = zip(*found, (b"", b"", len(words)))
        return pa.RecordBatch.from_arrays([pa.array(first, pa.binary()), pa.array(second, pa.binary()), pa.array(n, pa.int64())],
                                          ["first", "second", "n"])

    block: list[bytes] = []
    for batch in batches:
        for text in batch.column("text"):
            for words in word_runs(text.as_py()):
                block += [*words, b""]  # texts do not run into each other
                if len(block) >= BLOCK_WORDS:
                    yield counted(block)
                    block = []
    if block:
        yield counted(block)


def head_vocabulary(texts: DataFrame) -> FeatureBuckets:
    """The features that are frequent in all of ``texts`` (column ``text``, no nulls)."""
    counts = written(texts.mapInArrow(_frequent, "first binary, second binary, n long").groupBy("first", "second").agg(
        F.sum("n").alias("n")), "frequent-features")
    total = counts.where("first = X'' AND second = X''").first()
    rows = counts.where((F.col("n") >= HEAD_SHARE * (total["n"] if total else 0)) & (F.length("first") > 0)).orderBy(
        "first", "second").collect()
    return FeatureBuckets([bytes(r["first"]) for r in rows if not r["second"]],
                          [(bytes(r["first"]), bytes(r["second"])) for r in rows if r["second"]])


def bucket_totals(texts: DataFrame, head) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket. ``head`` is a broadcast vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                for buckets in head.value.of(text.as_py()):
                    totals += np.bincount(buckets, minlength=BUCKETS)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["bucket", "n"])

    totals = np.zeros(BUCKETS, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket is commoner in the target, smoothed by one, rounded down."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def resample_towards(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Documents drawn to resemble ``target``: ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank``.

    ``weight`` is the mean gain of a document's features, ``score`` adds seeded Gumbel noise,
    and ``rank`` numbers the drawn documents from the highest score: ``percent`` percent, rounded
    down, of those with at least ``least_words`` words, the smaller id first among equal scores.
    Other documents have no rank. One row for each input row; null and empty texts have no
    features and weight 0. Rows without an id are scored but never drawn. An empty target
    leaves weights that only tell rare features from common ones.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    docs, spark = docs.select(F.col("doc_id").cast("long"), text), docs.sparkSession
    head = spark.sparkContext.broadcast(head_vocabulary(docs.select("text")))
    gain = gains(bucket_totals(docs.select("text"), head), bucket_totals(target.select(text), head))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weights = [], [], []
            for text in batch.column("text"):
                sizes, total = [0, 0], 0
                for k, buckets in enumerate(head.value.of(text.as_py())):
                    sizes[k % 2] += len(buckets)
                    total += int(gain[buckets].sum())
                words.append(sizes[0])
                features.append(sum(sizes))
                weights.append(total // sum(sizes) if sizes[0] else 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in (words, features, weights)]],
                                             ["doc_id", "n_words", "n_features", "weight"])

    seeded = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(seeded, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = written(docs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long").withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(uniform)))), "scored")

    may_be_drawn = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    drawn = scored.where(may_be_drawn)
    # a place is that of the score, from one row for each whole number that scores take, plus that among equal scores
    places = drawn.groupBy("score").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(
        Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy("score").orderBy("doc_id", "weight", "n_features")
    rank = F.col("before") + F.row_number().over(within)
    drawn = drawn.join(F.broadcast(places.select("score", "before")), "score").withColumn("rank", rank)
    most = percent * scored.where(may_be_drawn).count() // 100
    rest = scored.where(~may_be_drawn).withColumn("rank", F.lit(None).cast("long"))
    return drawn.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank"))).unionByName(rest, allowMissingColumns=True).select(
        "doc_id", "n_features", "weight", "score", "rank")
