"""Text quality by compression.

One zstandard dictionary is built from texts labelled good and one from texts labelled
bad. A text is cut into short blocks, so that a long one cannot serve as its own
dictionary, and each block is compressed with both. The difference of the compressed
sizes, over their sum, tells which kind of text it resembles. A logistic model fitted on
labelled texts that built neither dictionary turns it into a probability; it also sees how
far the text compresses at all, which sets apart texts that only repeat themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.labelled import fit_logistic, held_out, labelled_texts, logistic

# labelled texts of each class that a model is built from
SAMPLE_ROWS = 3_000
BLOCK_BYTES = 2_048
DICTIONARY_BYTES = 112_640
LEVEL = 3


def _blocks(text: str) -> list[bytes]:
    data = text.encode()
    return [data[k:k + BLOCK_BYTES] for k in range(0, len(data), BLOCK_BYTES)]


def build_dictionary(texts: list[str]) -> bytes:
    """A dictionary for texts like these; the end of the texts themselves if they are too few to train one."""
    blocks = [b for t in texts for b in _blocks(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, k=64, d=8, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:]


class CompressionClassifier:
    """The probability that a text is good, from two dictionaries and a fitted calibration."""

    def __init__(self, good: bytes, bad: bytes, fitted: np.ndarray | None = None):
        self.compressors = []
        for content in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(
                dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False))
        self.fitted = fitted

    def features(self, texts: list[str]) -> np.ndarray:
        """Normalised size difference, and logarithm of the mean compressed share."""
        out = np.zeros((len(texts), 2))
        for row, text in zip(out, texts):
            if blocks := _blocks(text):
                good, bad = (sum(len(c.compress(b)) for b in blocks) for c in self.compressors)
                row[:] = (bad - good) / (bad + good), np.log((bad + good) / 2 / sum(map(len, blocks)))
        return out

    def scores(self, texts: list[str]) -> np.ndarray:
        """0.5 for texts without a character: nothing speaks for or against them."""
        known = np.array([bool(t) for t in texts], bool)
        return np.where(known, logistic(self.fitted, self.features(texts) * [20, 1]), 0.5)


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[bytes, bytes, np.ndarray] | None:
    """Dictionaries and calibration from up to ``rows`` texts of each class; None without both classes."""
    sample = labelled_texts(docs, labels, "quality", rows)
    sample = sample[sample["text"] != ""]
    turn = sample.groupby("label").cumcount() % 2  # every other text calibrates
    parts = [list(sample["text"][(turn == 0) & (sample["label"] == k)]) for k in (1, 0)]
    rest = sample[turn == 1]
    if rest["label"].nunique() < 2:
        return None
    good, bad = map(build_dictionary, parts)
    seen = CompressionClassifier(good, bad).features(list(rest["text"])) * [20, 1]
    return good, bad, fit_logistic(seen, rest["label"].to_numpy(float), rest["weight"].to_numpy())


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """The score of the column ``text``, by a model trained on the labels of ``docs``.

    Null and empty texts score 0.5, as do all texts where labels of one class are missing.
    """
    model = train(docs, labels)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        classifier = model and CompressionClassifier(*model)
        for texts in batches:
            yield pd.Series(classifier.scores(list(texts)) if model else np.full(len(texts), 0.5))

    return score(F.coalesce("text", F.lit("")))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better), ``predicted``.

    ``predicted`` is 1 from a score of 0.5. Labels of the held-out fold are never read, and
    nothing but the text enters a score. One row for each input row.
    """
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(docs, labels).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, all columns kept, that the classifier does not reject."""
    return docs.where(quality_score(docs, labels) >= 0.5)
