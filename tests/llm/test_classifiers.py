"""Classifiers on labels that they did not learn from, and on tables that hold nothing to learn."""

import random

import numpy as np
import pytest

from quarry.llm import toxicity
from quarry.llm.labelled import excerpt


def test_products_are_taken_over_all_texts(spark):
    rng = np.random.default_rng(3)
    texts = [np.flatnonzero(rng.random(6) < 0.4) for _ in range(100)] + [np.zeros(0, int)]
    held = spark.createDataFrame([(t.tolist(),) for t in texts], "traits array<int>").repartition(5)
    band = np.array([0, -1, 1, 1, -1, 3])
    rows = np.array([[*(np.log1p(sum(band[k] == b for k in t)) for b in range(4)), 1] for t in texts], float)
    assert np.allclose(toxicity._mean_products(held, band, len(texts)), rows.T @ rows / len(texts))


def test_only_significant_traits_have_a_band():
    toxic, others = np.array([50, 50, 3, 20]), np.array([100, 5_000, 250, 0])
    assert toxicity.bands(toxic, 100, others, 10_000).tolist() == [7, -1, -1, 15]


def test_the_fitted_risk_is_the_least_that_is_not_negative():
    rng, prior = np.random.default_rng(5), 0.3
    toxic = np.column_stack([rng.random((40, 3)) < 0.7, np.ones(40)]).astype(float)
    others = np.column_stack([rng.random((400, 3)) < 0.2, np.ones(400)]).astype(float)

    def risk(w):
        harmless = np.mean((1 + others @ w) ** 2) - prior * np.mean((1 + toxic @ w) ** 2)
        return (max(0, harmless) + prior * np.mean((1 - toxic @ w) ** 2)) / 4 + 5e-4 * w[:-1] @ w[:-1]

    best = toxicity.fit_positive_unlabelled(toxic.T @ toxic / 40, others.T @ others / 400, prior)
    assert all(risk(best) <= risk(best + rng.normal(0, size, 4)) + 1e-6 for size in (0.001, 0.01, 0.1, 1) for _ in range(200))


def test_excerpts_reach_from_start_to_end(spark):
    text = "".join(f"{k:06d}" for k in range(10_000))
    short, long = (r[0] for r in spark.createDataFrame([(text[:20_000],), (text,)], "text string").select(excerpt()).collect())
    assert short == text[:20_000]
    pieces = long.split(" ")
    assert len(pieces) == 10 and all(len(p) == 2_000 and p in text for p in pieces)
    assert text.startswith(pieces[0]) and text.endswith(pieces[-1])
