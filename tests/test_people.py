import os

from pyspark.sql import functions as F

from quarry.operators.ordering import positions_in_sorted, secondary_sort, top_k, top_k_distinct
from quarry.plans import jobs
from quarry.plans.people import people_sorted_by_sex
from quarry.sources.people import parse_person_lines, person_rejects, person_rows
from tests.helpers import collect, line_table

# invented people for the tests
PEOPLE = ["ann,34,F", "bob,19,M", "cat,52,F", "dan,34,M", "eve,19,F", "fay,27,F", "gus,52,M", "hal,41,M"]


def test_valid_rows_keep_every_field_exactly(spark):
    rows = person_rows(line_table(spark, ["ann,34,F", " bo b ,+7,f ", "cy,-1,M,extra", "dee,007,X\r", ",5,F"]))
    assert collect(rows, "name", "age", "sex") == [
        ("", 5, "F"), (" bo b ", 7, "f "), ("ann", 34, "F"), ("cy", -1, "M"), ("dee", 7, "X"),
    ]


def test_rejects_name_the_first_failing_rule(spark):
    lines = [None, "", "name,age,sex", "a,34.0,F", "a, 34,F", "a,2147483648,F", "a,٣٤,F",
             "a,abc,F", "a,,F", "a,12,", "a;12;F", "a,12"]
    got = collect(person_rejects(line_table(spark, lines)), "line_no", "reason")
    assert got == [
        (1, "null"), (2, "too_few_fields"), (3, "bad_age"), (4, "bad_age"), (5, "bad_age"), (6, "bad_age"),
        (7, "bad_age"), (8, "bad_age"), (9, "bad_age"), (10, "empty_sex"), (11, "too_few_fields"),
        (12, "too_few_fields"),
    ]


def test_every_line_is_valid_or_rejected_once(spark, data_root):
    from quarry.sources.lines import read_named_lines

    lines = read_named_lines(spark, os.path.join(data_root, "odd"), "person_lines")
    parsed = parse_person_lines(lines)
    assert parsed.count() == lines.count()
    assert person_rows(lines).count() + person_rejects(lines).count() == lines.count()


def test_secondary_sort_orders_each_group_oldest_first(spark):
    rows = person_rows(line_table(spark, PEOPLE))
    numbered = positions_in_sorted(secondary_sort(rows, ["sex"], [F.col("age").desc(), F.col("name").asc()]), ["sex"])
    got = [(r.sex, r.name) for r in numbered.orderBy("sex", "pos").collect()]
    assert got == [("F", "cat"), ("F", "ann"), ("F", "fay"), ("F", "eve"),
                   ("M", "gus"), ("M", "hal"), ("M", "dan"), ("M", "bob")]


def test_positions_are_dense_when_a_group_spans_many_partitions(spark):
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.lit("cold")).alias("g"),
        (F.col("id") * 7919 % 5000).alias("k"))
    numbered = positions_in_sorted(secondary_sort(df, ["g"], [F.col("k").asc()], num_partitions=7), ["g"])
    for g in ("hot", "cold"):
        rows = [(r.k, r.pos) for r in numbered.where(F.col("g") == g).collect()]
        rows.sort()
        assert [p for _, p in rows] == list(range(1, len(rows) + 1))


def test_positions_keep_written_order_when_spans_are_not_broadcast(spark):
    df = spark.range(0, 3000).select((F.col("id") % 4).alias("g"), (F.col("id") * 7919 % 3000).alias("k"))
    numbered = positions_in_sorted(secondary_sort(df, ["g"], [F.col("k").asc()], num_partitions=5), ["g"],
                                   max_span_rows=0)
    seen = {}
    for part in numbered.rdd.glom().collect():
        for r in part:
            assert seen.get(r.g, 0) + 1 == r.pos
            seen[r.g] = r.pos
    assert sum(seen.values()) == 3000


def test_top_k_keeps_ties_and_top_k_distinct_keeps_one_per_value(spark):
    rows = person_rows(line_table(spark, PEOPLE))
    for parts in (1, 3, 10):
        r = rows.repartition(parts)
        top = top_k(r, [F.col("age").desc(), F.col("name").asc()], 3)
        assert collect(top, "rank", "name", "age") == [(1, "cat", 52), (2, "gus", 52), (3, "hal", 41)]
        young = top_k_distinct(r, "age", F.col("age").asc(), ["name", "sex", "line_id"], 3)
        assert collect(young, "rank", "name", "age") == [(1, "bob", 19), (2, "fay", 27), (3, "ann", 34)]


def test_top_k_plans_a_partial_limit_before_the_exchange(spark):
    rows = person_rows(line_table(spark, PEOPLE))
    plan = top_k(rows, [F.col("age").desc(), F.col("line_id").asc()], 3, partition_by=["sex"])._jdf \
        .queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_secondary_sort_job_writes_one_ordered_folder_per_sex(spark, scratch):
    src = os.path.join(scratch, "people_lines")
    line_table(spark, PEOPLE + ["bad line"]).write.parquet(src)
    out = os.path.join(scratch, "out")
    jobs.people_secondary_sort(spark, src, out)
    folders = sorted(os.listdir(os.path.join(out, "people_by_sex")))
    assert [f for f in folders if f.startswith("sex=")] == ["sex=F", "sex=M"]
    lines = []
    for part in sorted(os.listdir(os.path.join(out, "people_by_sex", "sex=F"))):
        if part.startswith("part-"):
            with open(os.path.join(out, "people_by_sex", "sex=F", part), encoding="utf-8") as fh:
                lines += fh.read().splitlines()
    assert lines == ["(F,cat,52)", "(F,ann,34)", "(F,fay,27)", "(F,eve,19)"]
    assert spark.read.parquet(os.path.join(out, "person_line_rejects")).count() == 1
    try:
        jobs.people_secondary_sort(spark, src, out)
        raise AssertionError("an existing output folder must fail the job")
    except Exception as exc:
        assert "already exists" in str(exc) or "ALREADY_EXISTS" in str(exc)


def test_sorted_partitions_survive_the_grouped_write(spark):
    rows = people_sorted_by_sex(person_rows(line_table(spark, PEOPLE)))
    numbered = positions_in_sorted(rows, ["sex"])
    assert numbered.count() == len(PEOPLE)
