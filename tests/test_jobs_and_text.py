import os

from quarry.plans import jobs
from quarry.sources.lines import read_text_lines
from tests.helpers import collect, files_table, line_table

# invented person and contact lines
PEOPLE = ["ann,34,F", "bob,19,M", "cat,52,F", "cat,52,F", "bad"]
CONTACTS = ["a,b c", "b,a", ",x", "c"]


def test_tuple_text_round_trips_through_text_files(spark, scratch):
    src = os.path.join(scratch, "people")
    line_table(spark, PEOPLE).write.parquet(src)
    out = os.path.join(scratch, "out")
    jobs.people_tuple_text(spark, src, out)
    back = read_text_lines(spark, os.path.join(out, "people_text", "*"))
    got = sorted((os.path.basename(os.path.dirname(r.path)), r.line) for r in back.collect())
    assert got == [("sex=F", "(F,ann,34)"), ("sex=F", "(F,cat,52)"), ("sex=F", "(F,cat,52)"), ("sex=M", "(M,bob,19)")]


def test_ingest_jobs_write_results_and_quarantine(spark, scratch):
    src = os.path.join(scratch, "people")
    line_table(spark, PEOPLE).write.parquet(src)
    jobs.distinct_person_records(spark, src, os.path.join(scratch, "d"))
    d = spark.read.parquet(os.path.join(scratch, "d", "distinct_person_records"))
    assert collect(d, "name", "copies", "first_line_id") == [("ann", 1, 1), ("bob", 1, 2), ("cat", 2, 3)]
    assert spark.read.parquet(os.path.join(scratch, "d", "person_line_rejects")).count() == 1
    csrc = os.path.join(scratch, "contacts")
    line_table(spark, CONTACTS).write.parquet(csrc)
    jobs.contact_graph(spark, csrc, os.path.join(scratch, "g"))
    edges = collect(spark.read.parquet(os.path.join(scratch, "g", "contact_edges")))
    assert edges == [("a", "b"), ("a", "c"), ("b", "a")]
    adj = {r.user: list(r.friends) for r in spark.read.parquet(os.path.join(scratch, "g", "contact_adjacency")).collect()}
    assert adj == {"a": ["b", "c"], "b": ["a"], "c": []}
    rejects = collect(spark.read.parquet(os.path.join(scratch, "g", "contact_line_rejects")), "line_id", "reason")
    assert rejects == [(3, "empty_owner")]


def test_closes_job_writes_one_ordered_file_set_per_company(spark, scratch):
    src = os.path.join(scratch, "quotes")
    line_table(spark, ["AB,2020-01-03,2.5", "AB,2020-01-02,1", "CD,2020-01-02,NaN", "AB,2020-01-02,1e1"]).write.parquet(src)
    out = os.path.join(scratch, "out")
    jobs.closes_by_company(spark, src, out)
    folder = os.path.join(out, "closes_by_company", "company=AB")
    lines = []
    for part in sorted(p for p in os.listdir(folder) if p.startswith("part-")):
        with open(os.path.join(folder, part), encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    assert lines == ["AB,2020-01-02,1.0", "AB,2020-01-02,10.0", "AB,2020-01-03,2.5"]


def test_network_and_drift_jobs_write_their_results(spark, scratch):
    src, out = os.path.join(scratch, "friends"), os.path.join(scratch, "out")
    line_table(spark, ["1 2", "3", "4 2", "x"]).write.parquet(src)
    jobs.friend_components(spark, src, out)
    found = spark.read.parquet(os.path.join(out, "friend_components"))
    assert collect(found, "user", "component", "size") == [(1, 1, 3), (2, 1, 3), (3, 3, 1), (4, 1, 3)]
    assert spark.read.parquet(os.path.join(out, "friend_line_rejects")).count() == 1
    text = os.path.join(scratch, "corpus")
    files_table(spark, {"corpus/x/a.txt": ["a b", "a b", "a c"], "corpus/y/b.txt": ["a c"]}).write.parquet(text)
    jobs.bigram_collection_drift(spark, text, out)
    found = spark.read.parquet(os.path.join(out, "bigram_collection_drift"))
    assert collect(found, "collection", "w2", "n", "total") == [("x", "b", 2, 3), ("x", "c", 1, 3), ("y", "b", 0, 1), ("y", "c", 1, 1)]
