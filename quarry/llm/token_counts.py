"""Token counts of whole texts under a sentencepiece model.

Huge documents are encoded in overlapping chunks with offsets. Two neighbouring chunks
are spliced at a position that starts a token in both and is *stable*: no piece of the
vocabulary holds the two characters around it side by side, so no merge can ever cross
it, whatever stands further away. Where an overlap holds no such position it is widened,
at worst until the chunks become one. The sum is therefore exactly the count of the text
encoded in one go, in memory bounded by a few chunks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # how pieces spell a space
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 1_024
# words whose counts a worker remembers (about 100 bytes each)
REMEMBERED_WORDS = 500_000


class _WordCounts(dict):
    """Tokens of a word with the space before it, encoded when first met."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> int:
        n = len(self.encode(word))
        if len(self) < REMEMBERED_WORDS:
            self[word] = n
        return n


class TokenCounter:
    """Counts tokens exactly as the model does, without begin, end or other added tokens."""

    def __init__(self, model: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = (self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size()))
        self.joined = {pair for piece in pieces for pair in zip(piece, piece[1:])}
        # a space after another character is then always a stable boundary
        self.spaces_part_words = not any(b == SPACE != a for a, b in self.joined)
        self.words = _WordCounts(self.processor.encode)

    def count(self, text: str) -> int:
        if len(text) > self.chunk:
            return self._spliced(text)
        if not self.spaces_part_words or SPACE in text:
            return len(self.processor.encode(text))
        if text.endswith(" ") or text.startswith(" ") or "  " in text:
            # runs of spaces belong to the word after them; a final space is a piece itself
            words = re.split("(?<=[^ ]) ", text)
            return sum(map(self.words.__getitem__, words)) + (words[-1] == "" != text)
        return sum(map(self.words.__getitem__, text.split(" ")))

    def _starts(self, text: str, begin: int, end: int) -> np.ndarray:
        """Where the tokens of ``text[begin:end]`` start, as positions in ``text``."""
        offsets = self.processor.encode(text[begin:end], return_type="offset_mapping")["offsets"]
        return np.fromiter((a for a, _ in offsets), np.int64, len(offsets)) + begin

    def _boundary(self, text: str, left: np.ndarray, right: np.ndarray, begin: int) -> int | None:
        """The first stable token start after ``begin`` that both encodings have."""
        for p in np.intersect1d(left[left > begin], right):
            if (text[p - 1].replace(" ", SPACE), text[p].replace(" ", SPACE)) not in self.joined:
                return int(p)
        return None

    def _spliced(self, text: str) -> int:
        total = done = begin = 0
        end, step, width = self.chunk, self.chunk, self.overlap
        starts = self._starts(text, begin, end)
        while end < len(text):
            next_begin, next_end = max(begin, end - width), min(len(text), end + step)
            following = self._starts(text, next_begin, next_end)
            if next_begin == begin:  # widened to the whole chunk: the longer one replaces it
                step *= 2
            else:
                splice = self._boundary(text, starts, following, max(next_begin, done))
                if splice is None:
                    width *= 2
                    continue
                total += int(np.count_nonzero((starts >= done) & (starts < splice)))
                done, step = splice, self.chunk
            begin, end, starts, width = next_begin, next_end, following, self.overlap
        return total + int(np.count_nonzero(starts >= done))


@lru_cache(maxsize=2)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``.

    One row for each input row, repeated rows and null ids included. A null or empty text
    has no bytes and no tokens. ``over_limit`` is ``n_tokens > limit``. The model file is
    read where the job is started and sent to the workers.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model.value)
        for batch in texts:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)
