"""Queries over delivered person lines (``person_lines``): typed rows, quarantine,
rankings, secondary sort and text rendering.

Every query takes ``(spark, tables_dir)``, where ``tables_dir`` holds the Parquet
tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import positions_in_sorted, secondary_sort, top_k, top_k_distinct
from quarry.sources.lines import read_named_lines
from quarry.sources.people import person_rejects, person_rows

K = 10
QUARTILES = (0.25, 0.5, 0.75, 0.99)
# percentile_approx accuracy: rank error at most rows / accuracy
QUANTILE_ACCURACY = 10_000


def people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return person_rows(read_named_lines(spark, tables_dir, "person_lines"))


def person_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid person lines as typed rows ``line_id, path, name, age, sex``."""
    return people(spark, tables_dir)


def person_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person lines that do not parse, with the first reason each fails."""
    return person_rejects(read_named_lines(spark, tables_dir, "person_lines"))


def distinct_person_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-duplicate person rows collapsed: ``name, age, sex, copies, first_line_id``."""
    return people(spark, tables_dir).groupBy("name", "age", "sex").agg(
        F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id")
    )


def _oldest_first():
    return [F.col("age").desc(), F.col("name").asc()]


def top_oldest_per_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten oldest people in each exact sex value; ties by name, then line_id."""
    ranked = top_k(people(spark, tables_dir), [*_oldest_first(), F.col("line_id").asc()], K, partition_by=["sex"])
    return ranked.select("sex", "rank", "line_id", "name", "age")


def oldest_people_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten oldest people overall, repeated lines as separate rows."""
    order = [*_oldest_first(), F.col("sex").asc(), F.col("line_id").asc()]
    return top_k(people(spark, tables_dir), order, K).select("rank", "line_id", "name", "age", "sex")


def youngest_distinct_ages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten smallest distinct ages, each with its first person by name, sex, line_id."""
    ranked = top_k_distinct(people(spark, tables_dir), "age", F.col("age").asc(), ["name", "sex", "line_id"], K)
    return ranked.select("rank", "age", "line_id", "name", "sex")


def youngest_distinct_ages_per_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sex value, the ten smallest distinct ages with their first person by name, line_id."""
    ranked = top_k_distinct(people(spark, tables_dir), "age", F.col("age").asc(), ["name", "line_id"], K,
                            partition_by=["sex"])
    return ranked.select("sex", "rank", "age", "line_id", "name")


def age_quantiles_by_sex_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and approximate age quartiles and 99th percentile per sex value."""
    q = F.percentile_approx("age", list(QUARTILES), QUANTILE_ACCURACY)
    agg = people(spark, tables_dir).groupBy("sex").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select("sex", "rows", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p25", "p50", "p75", "p99"))])


def people_sorted_by_sex(rows: DataFrame) -> DataFrame:
    """Rows grouped by sex, oldest first, then name and line_id, range-partitioned."""
    return secondary_sort(rows, ["sex"], [*_oldest_first(), F.col("line_id").asc()])


def tuple_text() -> F.Column:
    """``(sex,name,age)`` with no spaces added."""
    return F.concat(F.lit("("), F.col("sex"), F.lit(","), F.col("name"), F.lit(","), F.col("age").cast("string"), F.lit(")"))


def people_secondary_sort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid person with ``pos``, its 1-based place within its sex group."""
    numbered = positions_in_sorted(people_sorted_by_sex(people(spark, tables_dir)), ["sex"])
    return numbered.select("line_id", "sex", "name", "age", "pos")


def people_tuple_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid person rendered as ``(sex,name,age)``, with its line_id and sex."""
    return people(spark, tables_dir).select("line_id", "sex", tuple_text().alias("text"))
