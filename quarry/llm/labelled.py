"""Bounded training samples of labelled texts, and the fold that is held out from training."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# a model is trained on so many pieces, spread from start to end, of texts that are longer than all pieces together
PIECES = 10
PIECE_CHARS = 2_000


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label must not be learnt from: a fixed third of all ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def excerpt(text: str = "text") -> Column:
    """A text, or evenly spread pieces of it if it is long: the first starts it and the last ends it."""
    pieces = F.expr(f"transform(sequence(0L, {PIECES - 1}L), k -> substring({text},"
                    f" CAST(1 + k * (length({text}) - {PIECE_CHARS}) DIV {PIECES - 1} AS INT), {PIECE_CHARS}))")
    return F.when(F.length(text) <= PIECES * PIECE_CHARS, F.col(text)).otherwise(F.concat_ws(" ", pieces))


def sampled_texts(docs: DataFrame, chosen: DataFrame) -> pd.DataFrame:
    """The texts of the few ``chosen`` rows, long ones as excerpts, in a fixed order, with their other columns."""
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return texts.withColumn("text", excerpt()).orderBy("doc_id", "text").toPandas()


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> pd.DataFrame:
    """Up to ``rows`` texts of each class: ``text``, ``label`` (0 or 1) and ``weight``.

    The choice is random but fixed. Weights restore the shares that the classes have among
    all labels outside the held-out fold. Where a document is labelled twice, 1 wins.
    """
    known = (labels.where(F.col(label).isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max(label).alias("label"))
             .where("doc_id IS NOT NULL AND label IN (0, 1)"))
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id")).limit(rows) for k in (0, 1)]
    sample = sampled_texts(docs, chosen[0].union(chosen[1]))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    found = sample.groupby("label")["text"].transform("size") if len(sample) else []
    return sample.assign(weight=sample["label"].map(sizes).astype(float) / found if len(sample) else [])


def fit_logistic(features: np.ndarray, label: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic model, the last for the constant, by Newton's method."""
    rows = np.column_stack([features, np.ones(len(features))])
    weight, fitted = weight / weight.sum(), np.zeros(rows.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ fitted, -30, 30)))
        slope = rows.T @ (weight * (p - label)) + ridge * fitted
        bend = (rows * (weight * p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(fitted))
        fitted = fitted - np.linalg.solve(bend, slope)
    return fitted


def logistic(fitted: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The model's probabilities for rows of features."""
    return 1 / (1 + np.exp(-np.clip(features @ fitted[:-1] + fitted[-1], -30, 30)))
