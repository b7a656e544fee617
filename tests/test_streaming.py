"""Streams over a landing folder the test fills in two waves, stopping in between."""

import os
from quarry.streaming import ingest, stateful
from tests.helpers import collect, line_table

# invented person lines
WAVE_1 = ["ann,34,F", "bob,x,M", "cat,52,F"]
WAVE_2 = ["dan,34,M", None, "eve,19,F", "cat,52,F"]


def _land(spark, landing, name, lines, first_id):
    line_table(spark, lines, path=f"people/{name}.csv", first_id=first_id).write.parquet(os.path.join(landing, name))


def test_person_ingest_resumes_without_loss_or_duplicates(spark, scratch):
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    _land(spark, landing, "w1", WAVE_1, 1)
    for q in ingest.start_person_ingest(spark, os.path.join(landing, "*"), out, ck, available_now=True):
        q.awaitTermination()
    _land(spark, landing, "w2", WAVE_2, 10)
    for q in ingest.start_person_ingest(spark, os.path.join(landing, "*"), out, ck, available_now=True):
        q.awaitTermination()
    for q in ingest.start_person_ingest(spark, os.path.join(landing, "*"), out, ck, available_now=True):
        q.awaitTermination()
    rows = collect(spark.read.parquet(os.path.join(out, "person_records")), "line_id", "name")
    assert rows == [(1, "ann"), (3, "cat"), (10, "dan"), (12, "eve"), (13, "cat")]
    bad = collect(spark.read.parquet(os.path.join(out, "person_records_rejects")), "line_id", "reason")
    assert bad == [(2, "bad_age"), (11, "null")]


def test_top_oldest_stream_replaces_its_table(spark, scratch):
    landing, store, ck = (os.path.join(scratch, p) for p in ("landing", "store", "ck"))
    _land(spark, landing, "w1", WAVE_1, 1)
    stateful.start_top_oldest(spark, os.path.join(landing, "*"), store, ck, k=2, available_now=True).awaitTermination()
    _land(spark, landing, "w2", WAVE_2, 10)
    stateful.start_top_oldest(spark, os.path.join(landing, "*"), store, ck, k=2, available_now=True).awaitTermination()
    top = collect(stateful.stored_oldest(spark, store, k=2), "rank", "line_id", "name")
    assert top == [(1, 3, "cat"), (2, 13, "cat")]


def _bar_trade(i, minute, second, price, qty, late_minutes=0):
    import datetime as dt

    base = dt.datetime(2025, 6, 2, 14, 0, tzinfo=dt.timezone.utc)
    ts = base + dt.timedelta(minutes=minute, seconds=second)
    return (i, "ABCDE", ts, price, qty, "V1", ts + dt.timedelta(minutes=late_minutes, seconds=1))
