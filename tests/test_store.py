"""Stored tables: batches that replace themselves, stops part way, and refreshes in any batches."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from quarry.plans import contacts, corpus, friends, people, quotes
from quarry.sources.stored import newest, read_batches, write_batch
from tests.helpers import collect, files_table
from tests.oracle import rows_of_spark


def _files(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_a_batch_replaces_itself_and_leaves_others_alone(spark, scratch):
    path, schema = os.path.join(scratch, "t"), "k int, v string"
    assert read_batches(spark, path, schema).collect() == []
    write_batch(spark.createDataFrame([(1, "a"), (2, "b")], schema), path, 0)
    earlier = _files(path)
    write_batch(spark.createDataFrame([(2, "half")], schema), path, 1)
    write_batch(spark.createDataFrame([(2, "c"), (3, None)], schema), path, 1)
    assert earlier.items() <= _files(path).items()
    assert collect(newest(read_batches(spark, path, schema), ["k"]).where("k < 3"), "k", "v") == [(1, "a"), (2, "c")]
    assert collect(read_batches(spark, path, schema, up_to=0), "k", "v", "batch") == [(1, "a", 0), (2, "b", 0)]


# invented lines for all five sources
LANDED = {
    "person_lines": {"p/1.csv": ["ann,34,F", "bob,x,M", None], "p/2.csv": ["cat,52,F"], "p/3.csv": ["", "dan,1,M"]},
    "quote_lines": {"q/v/a.csv": ["AB,2020-01-02,1.0", "AB,2020-01-03,n/a"], "q/v/b.csv": ["AB,2020-01-02,2.0"], "q/v/c.csv": ["CD,2020-01-02,5.0"]},
    "corpus_lines": {"c/a/1.txt": ["a b a b", None], "c/a/2.txt": ["a b c", ""], "c/b/3.txt": ["b a"]},
    "friend_lists": {"g/1.txt": ["1 2,3", "2 1"], "g/2.txt": ["3 4", "x17 3", "2 5"], "g/3.txt": ["1 5", "6"]},
    "contact_lists": {"h/1.txt": ["a,b c", ",x"], "h/2.txt": ["a,d", "b"], "h/3.txt": ["c,a a c"]},
}


@pytest.fixture()
def tables_dir(spark, scratch):
    for source, files in LANDED.items():
        files_table(spark, files).write.parquet(os.path.join(scratch, "tables", f"{source}.parquet"))
    return os.path.join(scratch, "tables")


def _expected(spark, tables_dir):
    whole = (people.person_records, quotes.latest_closing_prices, corpus.bigram_counts, friends.friend_suggestions_job, contacts.contact_adjacency)
    return [rows_of_spark(query(spark, tables_dir)) for query in whole]
