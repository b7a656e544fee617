"""Answers worked out by hand for named queries, over small invented tables with ties, nulls and repeats."""

import datetime as dt

import pytest

from quarry.operators import graph as G
from quarry.plans import contacts, corpus, friends, people, quotes, trades
from tests.helpers import collect, files_table

FILES = {
    "person_lines": {"people/a/1.csv": ["ann,30,F", "ann,30,F", "bea,40,F", None, "cy,40,M", "abe,40,M", "dan,7,m"]},
    # the files land on 1, 2 and 3 January 2025
    "quote_lines": {
        "quotes/v1/a.csv": ["AB,2024-12-31,1", "AB,2024-12-31,2", "AB,2024-12-24,5", "AB,2024-12-24,5", None, "CD,2024-12-31,NaN"],
        "quotes/v2/b.csv": ["CD,2024-12-31,3", "CD,2024-12-31,NaN", "bad"],
        "quotes/corrections/c.csv": ["AB,2024-12-24,5"],
    },
    "corpus_lines": {"corpus/x/a.txt": ["a b a b", "a c\nb", None, ""], "corpus/y/b.txt": ["a c", "b a"]},
    "friend_lists": {"graph/friends/f.txt": ["1 2,3,3,1", "2 1,3", "4 2", "2 4", None, "5", "6 7", "7 8"]},
    "contact_lists": {"graph/contacts/c.txt": ["a,b c c", "b,a c", "c,", None, "A,b"]},
}


def _at(day, hour, minute=0, second=0.0):
    return dt.datetime(2025, 1, day, hour, minute, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)


TRADES = [
    (1, "X", _at(2, 10), 10.0, 5, "v", _at(2, 10)),
    (1, "X", _at(2, 10), 10.0, 5, "v", _at(2, 10)),
    (2, "X", _at(2, 10), 12.0, None, None, _at(2, 10, 1)),
    (3, "X", _at(3, 10), 9.0, 1, "v", _at(3, 10, 1, 1.5)),
    (4, "X", _at(3, 9, 59), None, 7, "v", _at(3, 9, 59)),
    (5, "Y", _at(3, 10), 3.0, None, "v", _at(3, 10)),
]
DEC_24, DEC_31, JAN_2, JAN_3 = dt.date(2024, 12, 24), dt.date(2024, 12, 31), dt.date(2025, 1, 2), dt.date(2025, 1, 3)
third = pytest.approx(1 / 3)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, files in FILES.items():
        files_table(spark, files).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame(TRADES, "trade_id long, ticker string, ts timestamp, price double, qty int, venue string,"
                                  " received_at timestamp").write.parquet(f"{folder}/trades.parquet")
    return folder


def test_linkers_with_long_lists_are_left_out(spark, tables):
    capped = G.suggestions(friends.edges(spark, tables), max_linker_degree=2)
    assert collect(capped, "user", "candidate", "via") == [(3, 2, [1])]
