import os

from pyspark.sql import functions as F

from quarry.operators import bigrams as B
from quarry.operators import graph as G
from quarry.operators.series import trailing_mean
from quarry.sources.adjacency import parse_contact_lines, valid_lists
from quarry.sources.corpus import split_physical_lines
from quarry.sources.lines import read_text_line_table
from quarry.sources.quotes import close_rows


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_text_files_become_a_numbered_line_table(spark, scratch):
    _write(scratch, "a.txt", "one\r\ntwo\n\nfour")
    _write(scratch, "b.txt", "x\n")
    rows = read_text_line_table(spark, os.path.join(scratch, "*.txt")).collect()
    got = sorted((os.path.basename(r.path), r.line_no, r.line) for r in rows)
    assert got == [("a.txt", 1, "one\r"), ("a.txt", 2, "two"), ("a.txt", 3, ""), ("a.txt", 4, "four"), ("b.txt", 1, "x")]
    assert sorted(r.line_id for r in rows) == [1, 2, 3, 4, 5]


def test_line_numbers_stay_exact_across_many_splits(spark, scratch):
    lines = [f"line {i}" for i in range(20000)]
    _write(scratch, "big.txt", "\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        table = read_text_line_table(spark, os.path.join(scratch, "big.txt"))
        got = {r.line_no: r.line for r in table.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i + 1: text for i, text in enumerate(lines)}


def test_the_sample_text_inputs_run_end_to_end(spark, scratch):
    _write(scratch, "graph.txt", "100,200 300 400 500 600\n200,100 300 400\n300,100 200 400 500\n"
                                 "400,100 200 300\n500,100 300\n600,100\n")
    _write(scratch, "stocks.txt", "GOOG,2004-11-04,184.70\nGOOG,2004-11-03,191.67\nGOOG,2004-11-02,194.87\n")
    _write(scratch, "input.txt", "java is a great language\njava is great\n")
    e = G.edges_from_lists(valid_lists(parse_contact_lines(read_text_line_table(spark, os.path.join(scratch, "graph.txt")))))
    assert G.common_friends(e).where(F.size("common") == 0).count() == 1
    closes = close_rows(read_text_line_table(spark, os.path.join(scratch, "stocks.txt")))
    avg = trailing_mean(closes, ["company"], ["date", "line_id"], "price", 2)
    assert [round(r.moving_avg, 3) for r in avg.orderBy("date").collect()] == [194.87, 193.27, 188.185]
    occ = B.bigram_occurrences(split_physical_lines(read_text_line_table(spark, os.path.join(scratch, "input.txt"))))
    assert B.bigram_counts(occ).where("w1 = 'java' AND w2 = 'is'").first().n == 2
