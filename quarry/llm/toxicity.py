"""Toxicity, learnt from confirmed toxic texts and unlabelled ones.

Unlabelled texts are mostly harmless but hold toxic ones too. The classifier minimises the
non-negative positive-unlabelled risk: the loss of calling unlabelled texts harmless, less
the share of it that toxic texts among them are expected to cause, which may not push the
estimate below zero. It looks at words, and word stems that a text keeps returning to, which
toxic texts hold significantly more often than others; its inputs are how many of them a
text holds in each band of how much more often that is. With squared loss the risk depends
on the unlabelled texts only through the mean products of these few inputs, so Spark takes
them over the whole corpus and no unlabelled text is left out. A logistic curve fitted on
labelled texts turns the output into a probability.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.labelled import fit_logistic, held_out, labelled_texts, logistic
from quarry.llm.scratch import written
from quarry.llm.word_hashes import mix, word_hashes

# labelled texts of each class that a model is trained on
SAMPLE_ROWS = 3_000
# toxic texts that must share a trait before it can say anything about others
LEAST_TEXTS = 3
# log-likelihood ratio above which a difference is chance in one of 1,000 cases
SIGNIFICANT = 10.83
# bytes that make a stem, and how many of 250 words must share one to tell something
STEM_BYTES = 6
STEM_LEVELS = np.array([2, 3, 4, 5, 6, 8, 10, 12], np.uint64)
# traits of one band are this much alike in the logarithm of how much more often toxic texts hold them
BAND = 0.5
_NO_PUNCTUATION = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def _traits(text: str) -> np.ndarray:
    """Hashes of a text's words and of how densely it uses their stems, sorted and distinct.

    Punctuation and the case of A-Z do not count. The density of a stem is one trait for
    each level that it reaches; in texts under 60 words it is that of a text of 60.
    """
    text = text.encode().translate(_NO_PUNCTUATION).decode()
    stems, times = np.unique(word_hashes(text, lower=True, leading=STEM_BYTES), return_counts=True)
    share = 250 * times / max(60, times.sum())
    often = share >= STEM_LEVELS[0]
    reached = share[often, None] >= STEM_LEVELS
    return np.unique(np.concatenate([word_hashes(text, lower=True), mix((stems[often, None] + STEM_LEVELS)[reached])]))


def _surprise(held: np.ndarray, texts: int, share: np.ndarray) -> np.ndarray:
    """Log-likelihood gained by the observed share of ``texts`` that hold a trait over the expected ``share``."""
    parts = ((held, texts * share), (texts - held, texts * (1 - share)))
    return sum(seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1)) for seen, expected in parts)


def candidate_traits(toxic: list[np.ndarray]) -> np.ndarray:
    """The traits that at least ``LEAST_TEXTS`` of the toxic texts share, sorted."""
    traits, held = np.unique(np.concatenate(toxic), return_counts=True)
    return traits[held >= LEAST_TEXTS]


def places_of(traits: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Where in the sorted ``candidates`` those of ``traits`` stand that are among them."""
    at = np.searchsorted(candidates, traits)
    traits, at = traits[at < len(candidates)], at[at < len(candidates)]
    return at[candidates[at] == traits]


def bands(toxic: np.ndarray, toxic_texts: int, unlabelled: np.ndarray, unlabelled_texts: int) -> np.ndarray:
    """The band of each trait, by how many texts of each kind hold it.

    It is -1 unless significantly more of the toxic texts hold the trait than of the unlabelled ones.
    """
    together = (toxic + unlabelled) / (toxic_texts + unlabelled_texts)
    ratio = 2 * (_surprise(toxic, toxic_texts, together) + _surprise(unlabelled, unlabelled_texts, together))
    odds = np.log(np.maximum(toxic, 1) / toxic_texts / ((unlabelled + 1) / (unlabelled_texts + 1)))
    telling = (ratio >= SIGNIFICANT) & (toxic / toxic_texts > unlabelled / unlabelled_texts)
    return np.where(telling, np.floor(np.maximum(odds, 0) / BAND), -1).astype(np.int64)


def inputs(texts: list[np.ndarray], band: np.ndarray) -> np.ndarray:
    """For each text, given as places of traits, the logarithm of 1 + its traits in each band; the last input is 1."""
    size = int(band.max(initial=-1)) + 2
    row, held = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), band[np.concatenate([np.zeros(0, int), *texts])]
    counts = np.bincount((row * size + held)[held >= 0], minlength=len(texts) * size).reshape(len(texts), size)
    out = np.log1p(counts)
    out[:, -1] = 1
    return out


def fit_positive_unlabelled(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, ridge: float = 1e-3) -> np.ndarray:
    """Weights of the linear classifier with the least non-negative risk under squared loss.

    ``toxic`` and ``unlabelled`` are the mean products of any two inputs, the constant last.
    Where the plain minimum has a negative estimate for harmless texts, that estimate counts
    only as much as brings it back to zero.
    """
    penalty = ridge * np.diag(np.append(np.ones(len(toxic) - 1), 0))

    def fitted(share: float) -> np.ndarray:
        bend = (share * unlabelled + (1 - share) * prior * toxic) / 2 + penalty
        return np.linalg.solve(bend, ((1 + share) * prior * toxic[-1] - share * unlabelled[-1]) / 2)

    def harmless_risk(weights: np.ndarray) -> float:
        shifted = weights + np.append(np.zeros(len(weights) - 1), 1)
        return shifted @ (unlabelled - prior * toxic) @ shifted

    if harmless_risk(fitted(1.0)) >= 0:
        return fitted(1.0)
    low, high = 0.0, 1.0
    while high - low > 1e-6:
        share = (low + high) / 2
        low, high = (low, share) if harmless_risk(fitted(share)) < 0 else (share, high)
    return fitted(high)


def _held_candidates(docs: DataFrame, candidates: np.ndarray) -> DataFrame:
    """Per document ``doc_id``, ``held_out`` and ``traits``, the places of the candidates that its text holds."""

    @F.pandas_udf("array<int>")
    def places(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([places_of(_traits(t), candidates) for t in texts], dtype=object)

    return written(docs.select("doc_id", held_out().alias("held_out"), places(F.coalesce("text", F.lit(""))).alias("traits")),
                   "traits")


def _mean_products(held: DataFrame, band: np.ndarray, texts: int) -> np.ndarray:
    """The mean product of any two inputs over all ``texts`` of ``held``."""
    size = int(band.max(initial=-1)) + 2

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = inputs(list(batch["traits"]), band)
            total += rows.T @ rows
        yield pd.DataFrame({"cell": np.arange(size * size), "total": total.ravel()})

    cells = held.select("traits").mapInPandas(products, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    return cells.orderBy("cell").toPandas()["total"].to_numpy(float).reshape(size, size) / texts


def _fit(held: DataFrame, sample: pd.DataFrame, candidates: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The band of each candidate, the weights of the inputs and the calibration."""
    chosen = held.sparkSession.createDataFrame(
        sample[["doc_id", "label", "weight"]].drop_duplicates("doc_id"), "doc_id long, label int, weight double")
    known = held.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "traits").toArrow().to_pandas()
    label, texts = known["label"].to_numpy(float), list(known["traits"])
    toxic = [t for t, y in zip(texts, label) if y]

    among_all = held.select(F.explode("traits").alias("trait")).groupBy("trait").count().toArrow()
    n, holders = held.count(), np.zeros(candidates)
    holders[among_all["trait"].to_numpy()] = among_all["count"].to_numpy()
    band = bands(np.bincount(np.concatenate(toxic), minlength=candidates), len(toxic), holders, n)

    rows = inputs(toxic, band)
    weights = fit_positive_unlabelled(rows.T @ rows / len(toxic), _mean_products(held, band, n),
                                      float(np.average(label, weights=known["weight"])))
    output = inputs(texts, band) @ weights
    return band, weights, fit_logistic(output[:, None], label, known["weight"].to_numpy(), ridge=1e-4)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is more toxic), ``predicted``.

    ``predicted`` is 1 from a score of 0.7. Labels of the held-out fold are never read, and
    nothing but the text enters a score. Null and empty texts score as texts without any
    telling trait; all scores are 0 where labels of one class are missing. One row for each
    input row.
    """
    sample = labelled_texts(docs, labels, "toxic", SAMPLE_ROWS)
    if sample["label"].nunique() < 2:
        scored = docs.select("doc_id", held_out().alias("held_out"), F.lit(0.0).alias("score"))
    else:
        candidates = candidate_traits([_traits(t) for t in sample["text"][sample["label"] == 1]])
        held = _held_candidates(docs, candidates)
        band, weights, calibration = _fit(held, sample, len(candidates))

        @F.pandas_udf("double")
        def score(traits: pd.Series) -> pd.Series:
            return pd.Series(logistic(calibration, (inputs(list(traits), band) @ weights)[:, None]))

        scored = held.select("doc_id", "held_out", score("traits").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
