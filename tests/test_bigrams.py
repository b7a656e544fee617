import os

from pyspark.sql import functions as F

from quarry.operators import bigrams as B
from quarry.sources.corpus import split_physical_lines
from tests.helpers import collect, line_table

CORPUS = [
    "java is a great language",
    "java is a programming language",
    "java is green fun language",
    "java is great",
    "programming with java is fun",
]
EXPECTED = [
    ("a", "great", 1, 2, 0.5), ("a", "programming", 1, 2, 0.5), ("fun", "language", 1, 1, 1.0),
    ("great", "language", 1, 1, 1.0), ("green", "fun", 1, 1, 1.0), ("is", "a", 2, 5, 0.4),
    ("is", "fun", 1, 5, 0.2), ("is", "great", 1, 5, 0.2), ("is", "green", 1, 5, 0.2),
    ("java", "is", 5, 5, 1.0), ("programming", "language", 1, 2, 0.5), ("programming", "with", 1, 2, 0.5),
    ("with", "java", 1, 1, 1.0),
]


def freqs(df):
    return B.relative_frequency(B.bigram_counts(B.bigram_occurrences(split_physical_lines(df))))


def test_relative_frequency_of_the_sample_corpus(spark):
    lines = line_table(spark, CORPUS)
    assert collect(freqs(lines)) == EXPECTED
    assert collect(freqs(lines.repartition(5))) == EXPECTED
    occ = B.bigram_occurrences(split_physical_lines(lines))
    assert occ.count() == 18
    assert B.bigram_marginals(B.bigram_counts(occ)).count() == 8


def test_star_and_punctuation_are_ordinary_tokens_and_short_lines_add_nothing(spark):
    got = collect(freqs(line_table(spark, ["", None, "solo", "   a b", "a *", "a !"])), "w1", "w2", "n", "rel_freq")
    assert [(w1, w2, n) for w1, w2, n, _ in got] == [("a", "!", 1), ("a", "*", 1), ("a", "b", 1)]
    assert all(abs(f - 1 / 3) < 1e-12 for *_, f in got)


def test_pairs_never_cross_line_feeds_and_keep_unusual_spaces(spark):
    cells = ["a b\r\nc d\n\ne f g\r", "x\ty　z"]
    phys = split_physical_lines(line_table(spark, cells))
    assert collect(phys, "line_id", "sub_no", "text") == [
        (1, 1, "a b"), (1, 2, "c d"), (1, 3, ""), (1, 4, "e f g"), (2, 1, "x\ty　z")]
    occ = collect(B.bigram_occurrences(phys), "line_id", "sub_no", "pos", "w1", "w2")
    assert occ == [(1, 1, 1, "a", "b"), (1, 2, 1, "c", "d"), (1, 4, 1, "e f", "g"), (2, 1, 1, "x", "y　z")]


def test_relative_frequencies_sum_to_one_per_word(spark, data_root):
    from quarry.plans.corpus import bigram_relative_frequency_job

    f = bigram_relative_frequency_job(spark, os.path.join(data_root, "odd"))
    sums = f.groupBy("w1").agg(F.sum("rel_freq").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_frequent_pairs_meet_the_support(spark):
    counts = B.bigram_counts(B.bigram_occurrences(split_physical_lines(line_table(spark, CORPUS))))
    assert collect(B.frequent_pairs(counts, 0.1), "w1", "w2") == [("is", "a"), ("java", "is")]
