"""The operators applied to whole tables: each function takes a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import contamination, exact_duplicates, mixing, near_duplicates, quality, repeated_passages, secrets
from quarry.llm import target_resampling, toxicity, url_filter
from quarry.llm import token_counts as counts
from quarry.llm import token_files as files
from quarry.llm.url_filter import UrlRule
from quarry.sources.stored import work_dir

URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 4,096 tokens."""
    return counts.token_counts(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    return quality.quality_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents, with a checksum of where they stand."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("spans", 256).alias("base_sha256"), "spans")


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token ids, and what the files hold for each."""
    path = work_dir(spark, "token-ids")
    files.write_token_files(_table(spark, tables_dir, "documents"), path, _tokenizer("word_bpe_49k.json"))
    return files.token_positions(spark, path)


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that earlier documents hold."""
    return repeated_passages.repeated_passages(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return contamination.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), words=3, percent=85)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a weighted mix of the sources takes."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each, of those equal but for white space."""
    return exact_duplicates.exact_duplicates(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity.toxicity_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts."""
    return target_resampling.resample_towards(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be used, by the rules for their hosts or by resemblance to decided URLs."""
    return url_filter.filter_urls(_table(spark, tables_dir, "pages"), URL_RULES)
