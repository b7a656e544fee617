"""Token ids of whole texts as ORC files, and what is read back from them.

Documents are range-partitioned by id before they are encoded, so that the files follow
each other in ascending id order and the expensive step runs once. ORC stores the ids as
run-length encoded integers with row indexes, and keeps minima, maxima and a Bloom filter
of ``doc_id`` for every row group: stripes can be read in parallel, and a lookup of a few
documents skips all other row groups.
"""

from __future__ import annotations

import json
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOKEN_FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"
# memory in which a worker remembers the ids of words, and of word parts, and what an entry takes beside its own bytes
REMEMBERED_BYTES = 72 << 20
ENTRY_BYTES = 170
_LAST_SIMPLE = "ɏ"  # up to here (Latin letters) case and composition need no context


def _byte_alphabet() -> list[str]:
    """How byte-level models spell the 256 bytes: printable ones as themselves."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class _Remembered(dict):
    def __init__(self, find):
        super().__init__()
        self.find = find
        self.room = REMEMBERED_BYTES

    def __missing__(self, key):
        value = self.find(key)
        if self.room > 0:
            self[key] = value
            self.room -= ENTRY_BYTES + len(key) + len(value)
        return value


class IdEncoder:
    """Ids that a tokenizer gives a text, as little-endian 32-bit integers.

    Where the tokenizer drops white space and treats the words between it on their own,
    each distinct word is encoded once and remembered; any other tokenizer gets whole
    texts. No special tokens are added; those spelled out in a text count as such.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.word_parts = self._word_parts(spec)
        self.alphabet = _byte_alphabet()
        self.words = _Remembered(self._word)
        self.parts = _Remembered(self._part)

    @staticmethod
    def _word_parts(spec: dict):
        """The pattern of word parts if words can be encoded one by one, else None."""
        norm = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        pre = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if norm != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in pre] != ["Split", "ByteLevel"]:
            return None
        split, level = pre
        if split["behavior"] != "Removed" or not split["invert"] or level["use_regex"] or level["add_prefix_space"]:
            return None
        return regex.compile(split["pattern"]["Regex"])

    def encode(self, text: str) -> bytes:
        if self.word_parts is None:
            return self._plain(text)
        return b"".join(map(self.words.__getitem__, text.encode().split()))

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if max(text) > _LAST_SIMPLE or "İ" in text or not text.isprintable() or any(s in text for s in self.special):
            return self._plain(text)
        parts = self.word_parts.findall(unicodedata.normalize("NFC", text).lower())
        return b"".join(map(self.parts.__getitem__, parts))

    def _part(self, part: str) -> bytes:
        spelled = "".join(self.alphabet[b] for b in part.encode())
        return np.array([t.id for t in self.tokenizer.model.tokenize(spelled)], "<u4").tobytes()


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> IdEncoder:
    return IdEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending ``doc_id`` order.

    One row for each input row (``TOKEN_FILE_SCHEMA``): ``part`` numbers the written
    partitions in order and ``part_start`` counts the ids before the row in its own. A null
    or empty text has only the end id. Rows without an id come first; rows that repeat an
    id are ordered by their text. An empty table leaves a readable, empty folder.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer.value), np.array([end_id], "<u4").tobytes()
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for k in range(0, len(batch), 1000):  # ids take more room than the texts
                rows = batch.slice(k, 1000)
                ids = [encoder.encode(t) + end for t in rows.column("text").to_pylist()]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                ends = np.cumsum(sizes)
                flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), pa.array(np.full(len(rows), part, np.int32)), pa.array(start + ends - sizes),
                    pa.array(sizes), pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), flat),
                ], ["doc_id", "part", "part_start", "n_tokens", "ids"])
                start += int(ends[-1])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, TOKEN_FILE_SCHEMA)
     .write.option("orc.create.index", "true").option("orc.bloom.filter.columns", "doc_id").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows; filters on ``doc_id`` skip stripes and row groups."""
    return spark.read.schema(TOKEN_FILE_SCHEMA).orc(path)


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` is the number of ids of all documents before it in the whole folder,
    ``ids_crc32`` the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        at, flat = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<i4", copy=False)
        return pa.array([zlib.crc32(flat[a:b]) for a, b in zip(at[:-1], at[1:])], pa.int64())

    rows = read_token_files(spark, path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each written partition, whatever the number of documents
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens",
        checksum("ids").alias("ids_crc32"))
