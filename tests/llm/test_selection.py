"""Resampling, URL filtering and hard negatives against plain-Python versions, on small tables with odd rows."""

import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives as negatives
from quarry.llm import target_resampling as resampling
from quarry.llm import url_filter as urls
from tests.helpers import collect

LOWER = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return words, [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def resampled(docs, target):
    """Weight, score and rank of each document, worked out one by one."""
    seen = [[0] * 10_000, [0] * 10_000]
    for counts, texts in zip(seen, ([t for _, t in docs], target)):
        for text in texts:
            for bucket in features(text)[1]:
                counts[bucket] += 1
    sizes = [sum(counts) + 10_000 for counts in seen]
    gain = [math.floor(1000 * math.log((t + 1) * sizes[0] / ((s + 1) * sizes[1]))) for s, t in zip(*seen)]
    rows, drawable = {}, []
    for doc, text in docs:
        words, buckets = features(text)
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        noise = (int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        score = weight + math.floor(-1000 * math.log(-math.log(noise)))
        rows[doc] = [len(buckets), weight, score, None]
        if len(words) >= 20:
            drawable.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(drawable)[:25 * len(drawable) // 100], 1):
        rows[doc][3] = rank
    return {(doc, *row) for doc, row in rows.items()}


def texts():
    rng = random.Random(3)
    words = ["the", "of", "Casa", "ÉTÉ", "x1", "naïve", "語語", "long" * 12, "very" * 40]
    made = [" ".join(rng.choices(words, weights=[9, 9, 3, 2, 2, 1, 1, 1, 1], k=rng.randint(15, 90))) for _ in range(200)]
    return [None, "", " .,;\n", "one", "two words", *made, made[0], made[0], "it's-a (test)\u00a0No.42 " * 9, "word " * 300_000]


def test_resampling_equals_a_plain_version(spark):
    docs = list(enumerate(texts()))
    target = ["the Casa of x1", None, "", "été ÉTÉ naïve 語語 the of the"]
    table = spark.createDataFrame([(d, t, "a", "b", 3) for d, t in docs], "doc_id long, text string, score string, rank string, n int")
    goal = spark.createDataFrame([(k, t) for k, t in enumerate(target)], "item_id long, text string")
    found = resampling.resample_towards(table.repartition(3), goal)
    assert {tuple(r) for r in found.collect()} == resampled(docs, target)


def test_resampling_of_odd_tables(spark):
    schema = "doc_id long, text string"
    goal = spark.createDataFrame([(1, "a b c")], schema)
    assert resampling.resample_towards(spark.createDataFrame([], schema), goal).collect() == []
    text = "again and " * 20
    rows = resampling.resample_towards(spark.createDataFrame([(None, text), *[(k % 2, text) for k in range(8)]], schema), goal.limit(0))
    ranks = {(r["doc_id"], r["rank"]) for r in rows.collect() if r["rank"] or r["doc_id"] is None}
    assert rows.count() == 9 and (None, None) in ranks and sorted(k for _, k in ranks if k) == [1, 2]


def test_any_head_vocabulary_gives_the_same_buckets():
    for text in texts()[5:60]:
        words, expected = features(text)
        for head in ([], words[:3], sorted(set(words))):
            head = [w.encode() for w in dict.fromkeys(head)]
            found = resampling.FeatureBuckets(head, list(zip(head, head[::-1]))).of(text)
            assert sorted(b for part in found for b in part.tolist()) == sorted(expected)


RULES = (urls.UrlRule("allow", "org"), urls.UrlRule("block", "shop.org", "/sale"), urls.UrlRule("allow", "shop.org", "/sale/books"),
         urls.UrlRule("block", "biz", "/x/"))


@pytest.mark.parametrize("url, host, path, rule", [
    (None, "", "", None), ("", "", "", None), ("no scheme.org/a", "", "", None), ("http://", "", "", None),
    ("https://Shop.ORG/sale/1?q=http://b.biz/x/", "shop.org", "/sale/1", "shop.org/sale"),
    ("http://www.shop.org/sale/books#x", "www.shop.org", "/sale/books", "shop.org/sale/books"),
    ("http://workshop.org/sale", "workshop.org", "/sale", "org/"), ("http://a.org", "a.org", "", None),
    ("http://a.org?x=/", "a.org", "", None), ("ftp://u@a.biz:80/x/", "u@a.biz:80", "/x/", None), ("x://a.biz/X/", "a.biz", "/X/", None),
    ("x\ny://a.biz/x/\n", "a.biz", "/x/\n", "biz/x/"),
])
def test_the_longest_rule_decides(spark, url, host, path, rule):
    row = urls.filter_urls(spark.createDataFrame([(1, url)], "page_id long, url string"), RULES).first()
    verdicts = {"org/": "allow", "shop.org/sale": "block", "shop.org/sale/books": "allow", "biz/x/": "block", None: "allow"}
    assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, rule, verdicts[rule])


def character_probability(char, context, addresses):
    """The probability of ``char`` after ``context``, smoothed by those after shorter contexts."""
    size, alphabet = len(context), {c for address in addresses[1] for c in address[urls.CONTEXT:]}
    if size:
        shorter = character_probability(char, context[1:], addresses)
    else:
        shorter = 1 / len(alphabet)
    at = [(a, k) for a in addresses[0] for k in range(urls.CONTEXT, len(a)) if a[k - size:k] == context]
    return (sum(a[k] == char for a, k in at) + urls.SMOOTHING * shorter) / (len(at) + urls.SMOOTHING)


def test_scores_equal_a_plain_character_model(spark):
    good, bad, unknown = ["good.org/a", "gold.org/b"], ["bad.biz/x/1"], ["golden.net", "badbiz.net/x", "é"]
    rows = [(k, u, v, False) for k, (u, v) in enumerate([(u, "allow") for u in good] + [(u, "block") for u in bad] + [(u, None) for u in unknown])]
    found = urls.scored_urls(spark.createDataFrame(rows, "key long, url string, verdict string, calibrates boolean"))
    padded = {u: urls.START * urls.CONTEXT + u + urls.END for u in good + bad + unknown}
    for key, score in found.collect():
        text = padded[rows[key][1]]
        each = [math.log(character_probability(text[k], text[k - urls.CONTEXT:k], ([padded[u] for u in good], list(padded.values()))))
                - math.log(character_probability(text[k], text[k - urls.CONTEXT:k], ([padded[u] for u in bad], list(padded.values()))))
                for k in range(urls.CONTEXT, len(text))]
        assert score == pytest.approx(sum(each) / len(each))


def test_undecided_urls_are_judged_by_resemblance(spark):
    rng = random.Random(1)

    def address(words, top):
        return f"https://{rng.choice(words)}-{rng.choice(words)}.{top}/x/{rng.choice(words)}{rng.randint(1, 99)}"

    good, bad = ["garden", "history", "physics", "museum"], ["casino", "jackpot", "betting", "poker"]
    rows = [address(good, "org") for _ in range(80)] + [address(bad, "biz") for _ in range(80)]
    asked = [(address(words, "net"), verdict) for words, verdict in ((good, "allow"), (bad, "block")) for _ in range(50)]
    table = [*rows, *[u for u, _ in asked], rows[0], None, "", "https://long.org/" + "a/" * 20_000]
    pages = spark.createDataFrame([(k, u, "r", "s", 1) for k, u in enumerate(table)], "page_id long, url string, rule string, score string, key int")
    found = {r["page_id"]: r for r in urls.filter_urls(pages, RULES).collect()}
    assert len(found) == len(table)
    right = sum(found[k]["verdict"] == verdict for k, (_, verdict) in enumerate(asked, len(rows)))
    assert right >= 95
    assert urls.filter_urls(pages.limit(0), RULES).collect() == []


def test_threshold_needs_both_kinds_and_separates_them():
    assert urls.best_threshold({(3, "allow"): 5}) is None
    assert urls.best_threshold({(-10, "block"): 5, (10, "allow"): 5}) * urls.STEPS == pytest.approx(0.5)
    assert 2 <= urls.best_threshold({(1, "block"): 9, (2, "allow"): 1, (2, "block"): 1, (3, "allow"): 9}) * urls.STEPS <= 3


def hard(rows, is_anchor):
    """Hard negatives by comparing everything with everything."""
    found = set()
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, kind) for i, kind, v in rows if i != anchor)
        for positive, i, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * positive >= 100 * s[0] >= 90 * positive][:10]
            found |= {(anchor, i, rank, j, -positive, -negative) for rank, (negative, j, _) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("clustered", [False, True])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, clustered):
    monkeypatch.setattr(negatives, "LEAF_SAMPLE", 20)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 15)
    rng = random.Random(4)
    centres = [[rng.randint(-200, 200) for _ in range(6)] for _ in range(8)]
    rows = []
    for k in range(600):
        vector = [c + rng.randint(-15, 15) for c in rng.choice(centres)] if clustered else [rng.randint(-9, 9) for _ in range(6)]
        rows.append((k, k % 3, vector if k % 4 else [20, 1, 0, 0, 0, -3]))  # a quarter are copies
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + rows[:40]], "vec_id long, label int, vector array<long>, leaf string, rank int")
    odd = spark.createDataFrame([(None, 1, [1], "", 0), (1000, None, [1], "", 0), (1100, 1, None, "", 0)], table.schema)
    found = negatives.hard_negatives(table.union(odd), F.col("vec_id") % 20 == 0)
    assert {tuple(r) for r in found.collect()} == hard(rows, lambda i: i % 20 == 0)


def test_hard_negatives_of_empty_and_tiny_tables(spark):
    schema = "vec_id long, label int, vector array<long>"
    for rows in ([], [(0, 1, [5])], [(0, 1, [5]), (1, 2, [3])], [(0, 1, []), (1, 1, []), (2, 2, [])]):
        found = negatives.hard_negatives(spark.createDataFrame(rows, schema), F.lit(True))
        assert {tuple(r) for r in found.collect()} == hard(rows, lambda i: True)


def test_the_tree_leaves_branches_out():
    import numpy as np
    rng = np.random.default_rng(2)
    rows = np.repeat(rng.normal(0, 100, (16, 8)), 100, axis=0).round() + rng.integers(-3, 4, (1600, 8))
    tree = negatives.HyperplaneTree.fit(rows, float(np.sqrt((rows**2).sum(axis=1).max())))
    leaf, ranges = tree.place(rows)
    merged = {}
    for node, point, branch, low, high in ranges:
        known = merged.get((node, point, branch), (np.inf, -np.inf))
        merged[node, point, branch] = min(low, known[0]), max(high, known[1])
    tree.set_ranges((*k, *v) for k, v in merged.items())
    scores = rows @ rows[0]
    reached = tree.reached(rows[0], scores[0] * 0.97, scores[0] * 1.03)
    assert set(leaf[(scores >= scores[0] * 0.97) & (scores <= scores[0] * 1.03)]) <= set(reached) and len(reached) < tree.leaves / 2


def test_vectors_with_missing_components_are_null(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), (None,), ([],)]
    found = spark.createDataFrame(rows, "embedding array<float>").select(negatives.quantised().alias("v"))
    assert [r["v"] for r in found.collect()] == [[128, -1], None, None, None, None, []]
    assert collect(found.where("v IS NOT NULL").select(F.size("v").alias("n"))) == [(0,), (2,)]
