"""Results as plain tuple text, for readers that know no Parquet."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import corpus, friends, people
from quarry.sources.writers import tuple_line


def exported_results(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The exported tables by name, with their columns in written order."""
    return {
        "people": people.person_records(spark, tables_dir).select("sex", "name", "age"),
        "bigrams": corpus.bigram_counts(spark, tables_dir).select("w1", "w2", "n"),
        "friends": friends.friend_edges(spark, tables_dir).select("src", "dst"),
    }


def tuple_text_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``result, text``: every row of the exported tables as a tuple such as ``(F,cat,52)``."""
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("result"), tuple_line(*df.columns).alias("text"))
        for name, df in exported_results(spark, tables_dir).items()])
