"""Batch jobs with explicit input and output locations.

Run one with ``python -m quarry.plans.jobs <job> --input <line table> --output <folder>``
or call the functions directly with a session. Inputs are Parquet line tables (see
``quarry.sources.lines``) or, with ``--format text``, plain text files read into the same
shape; every output goes to its own subfolder of ``--output``,
which must not exist yet. Invalid lines are written to a quarantine subfolder next to
the results instead of failing the job.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import bigrams as B
from quarry.operators import graph as G
from quarry.operators.ordering import positions_in_sorted, secondary_sort, top_k, top_k_distinct
from quarry.operators.trades import daily_bars
from quarry.plans.corpus import counts_by_collection, document_index as index_of, SIGNIFICANT
from quarry.plans.exports import exported_results
from quarry.plans.friends import backtest
from quarry.plans.orders import basket_rules as rules_of, order_baskets
from quarry.plans.people import people_sorted_by_sex, tuple_text
from quarry.plans.quotes import changed_lines, compare_closes, current_closes, moving_average_of_closes, price_risk, price_text
from quarry.plans.quotes import market_beta as beta_of, market_returns, price_returns
from quarry.plans.quotes import redelivery_audit, redelivery_differences
from quarry.plans.trades import against_prior_close
from quarry.sources.adjacency import list_rejects, parse_contact_lines, parse_friend_lines, valid_lists
from quarry.sources.corpus import split_physical_lines
from quarry.sources.lines import read_line_table, read_text_line_table, table_path
from quarry.sources.people import parse_person_lines, PERSON_COLUMNS, REJECT_COLUMNS
from quarry.sources.quotes import parse_quote_lines, CLOSE_COLUMNS
from quarry.sources.writers import write_table, write_text_by_group, write_tuples


def _read_lines(spark: SparkSession, path: str, input_format: str) -> DataFrame:
    """A line table from Parquet line tables or from plain text files."""
    if input_format == "text":
        return read_text_line_table(spark, path)
    if input_format == "parquet":
        return read_line_table(spark, path)
    raise ValueError(f"unknown input format {input_format!r}")


def _people(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> DataFrame:
    parsed = parse_person_lines(_read_lines(spark, input_path, input_format))
    write_table(parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS),
                os.path.join(output_dir, "person_line_rejects"))
    return parsed.where(F.col("reason").isNull()).select(*PERSON_COLUMNS)


def people_secondary_sort(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> None:
    """People grouped by sex, oldest first: ``people_by_sex/sex=<v>/`` text and positions."""
    numbered = positions_in_sorted(people_sorted_by_sex(_people(spark, input_path, output_dir, input_format)), ["sex"])
    write_text_by_group(numbered.withColumn("text", tuple_text()), os.path.join(output_dir, "people_by_sex"),
                        "sex", "text", order=["pos"])
    write_table(numbered.select("line_id", "sex", "name", "age", "pos"), os.path.join(output_dir, "people_positions"))


def people_tuple_text(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> None:
    """Every valid person as ``(sex,name,age)`` text, one folder per sex."""
    rows = _people(spark, input_path, output_dir, input_format)
    write_text_by_group(rows.withColumn("text", tuple_text()), os.path.join(output_dir, "people_text"), "sex", "text")


def oldest_people(spark: SparkSession, input_path: str, output_dir: str, k: int = 10, input_format: str = "parquet") -> None:
    """The ``k`` oldest valid people, ties as separate rows."""
    order = [F.col("age").desc(), F.col("name").asc(), F.col("sex").asc(), F.col("line_id").asc()]
    ranked = top_k(_people(spark, input_path, output_dir, input_format), order, k)
    write_table(ranked.select("rank", "line_id", "name", "age", "sex"), os.path.join(output_dir, "oldest_people"))


def youngest_distinct_ages(spark: SparkSession, input_path: str, output_dir: str, k: int = 10, input_format: str = "parquet") -> None:
    """The ``k`` smallest distinct ages with one representative person each."""
    ranked = top_k_distinct(_people(spark, input_path, output_dir, input_format), "age", F.col("age").asc(),
                            ["name", "sex", "line_id"], k)
    write_table(ranked.select("rank", "age", "line_id", "name", "sex"), os.path.join(output_dir, "youngest_distinct_ages"))


def _closes(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> DataFrame:
    parsed = parse_quote_lines(_read_lines(spark, input_path, input_format))
    write_table(parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS),
                os.path.join(output_dir, "quote_line_rejects"))
    return parsed.where(F.col("reason").isNull()).select(*CLOSE_COLUMNS)


def closing_price_moving_average(spark: SparkSession, input_path: str, output_dir: str, window: int = 2, input_format: str = "parquet") -> None:
    """Trailing ``window``-row mean close per company for every valid close."""
    avg = moving_average_of_closes(_closes(spark, input_path, output_dir, input_format), window)
    write_table(avg, os.path.join(output_dir, "closing_price_moving_average"))


def closes_by_company(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> None:
    """One text folder per company holding its closes in date order."""
    ordered = secondary_sort(_closes(spark, input_path, output_dir, input_format), ["company"],
                             [F.col("date").asc(), F.col("line_id").asc()])
    numbered = positions_in_sorted(ordered, ["company"]).withColumn("text", price_text())
    write_text_by_group(numbered, os.path.join(output_dir, "closes_by_company"), "company", "text", order=["pos"])
    write_table(numbered.select("line_id", "company", "pos", "text"), os.path.join(output_dir, "close_positions"))


def bigram_relative_frequency(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> None:
    """Bigram counts, marginals and relative frequencies of a corpus line table."""
    occ = B.bigram_occurrences(split_physical_lines(_read_lines(spark, input_path, input_format)))
    write_table(B.relative_frequency(B.bigram_counts(occ)), os.path.join(output_dir, "bigram_relative_frequency"))


def common_friends(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> None:
    """Mutual contacts of every connected pair of a contact line table."""
    parsed = parse_contact_lines(_read_lines(spark, input_path, input_format))
    write_table(list_rejects(parsed), os.path.join(output_dir, "contact_line_rejects"))
    edges = G.edges_from_lists(valid_lists(parsed))
    write_table(G.common_friends(edges), os.path.join(output_dir, "common_friends"))


def friend_suggestions(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> None:
    """Per user, friend-of-friend candidates with their linking friends, from friend lines."""
    parsed = parse_friend_lines(_read_lines(spark, input_path, input_format))
    write_table(list_rejects(parsed), os.path.join(output_dir, "friend_line_rejects"))
    lines = valid_lists(parsed)
    edges = G.edges_from_lists(lines)
    result = G.suggestions_by_user(edges, G.all_users(edges, G.owners_of(lines)))
    write_table(result, os.path.join(output_dir, "friend_suggestions"))


def friend_components(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> None:
    """Every user of a friend line table with the network it belongs to."""
    parsed = parse_friend_lines(_read_lines(spark, input_path, input_format))
    write_table(list_rejects(parsed), os.path.join(output_dir, "friend_line_rejects"))
    lines = valid_lists(parsed)
    edges = G.edges_from_lists(lines)
    write_table(G.networks(edges, G.all_users(edges, G.owners_of(lines))), os.path.join(output_dir, "friend_components"))


def bigram_collection_drift(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> None:
    """The bigrams of each collection, the most distinctive first."""
    counts = counts_by_collection(split_physical_lines(_read_lines(spark, input_path, input_format))).checkpoint()
    ordered = B.drift(counts, "collection").orderBy("collection", F.abs("drift").desc(), "w1", "w2")
    write_table(ordered, os.path.join(output_dir, "bigram_collection_drift"))


def company_risk(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> None:
    """Return, volatility and deepest fall of every company in a quote line table."""
    prices = current_closes(_closes(spark, input_path, output_dir, input_format))
    write_table(price_risk(prices), os.path.join(output_dir, "company_risk"))


def close_reconciliation(spark: SparkSession, tables_dir: str, output_dir: str, input_format: str = "parquet") -> None:
    """Last trades beside official closes, from a folder holding ``trades`` and ``quote_lines`` tables."""
    prices = current_closes(_closes(spark, table_path(tables_dir, "quote_lines"), output_dir, input_format))
    bars = daily_bars(spark.read.parquet(table_path(tables_dir, "trades")))
    write_table(compare_closes(bars, prices), os.path.join(output_dir, "close_reconciliation"))


def collocations(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> None:
    """The fixed phrases of a corpus line table."""
    occ = B.bigram_occurrences(split_physical_lines(_read_lines(spark, input_path, input_format)))
    write_table(B.collocations(B.bigram_counts(occ).checkpoint(), SIGNIFICANT), os.path.join(output_dir, "collocations"))


def suggestion_backtest(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> None:
    """How often suggestions from the earlier files of a friend line table came true."""
    table = _read_lines(spark, input_path, input_format)
    write_table(backtest(valid_lists(parse_friend_lines(table)), table), os.path.join(output_dir, "suggestion_backtest"))


def friend_influence(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> None:
    """PageRank of every user of a friend line table, highest first."""
    lines = valid_lists(parse_friend_lines(_read_lines(spark, input_path, input_format)))
    edges = G.edges_from_lists(lines).checkpoint()
    ranks = G.influence(edges, G.all_users(edges, G.owners_of(lines)))
    write_table(ranks.orderBy(F.col("rank").desc(), "user"), os.path.join(output_dir, "friend_influence"))


def tuple_text_export(spark: SparkSession, tables_dir: str, output_dir: str, input_format: str = "parquet") -> None:
    """People, bigram counts and friendships of a folder of tables as tuple text, one folder each."""
    if input_format != "parquet":
        raise ValueError("the export reads a folder of Parquet tables")
    for name, rows in exported_results(spark, tables_dir).items():
        write_tuples(rows, os.path.join(output_dir, name))


def person_records(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> None:
    """Typed person rows in ``person_records``, invalid lines in ``person_line_rejects``."""
    write_table(_people(spark, input_path, output_dir, input_format), os.path.join(output_dir, "person_records"))


def distinct_person_records(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> None:
    """Exact-duplicate person rows collapsed with their copy count and first line id."""
    rows = _people(spark, input_path, output_dir, input_format).groupBy("name", "age", "sex").agg(
        F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"))
    write_table(rows, os.path.join(output_dir, "distinct_person_records"))


def closing_prices(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> None:
    """Typed closes in ``closing_prices``, invalid lines in ``quote_line_rejects``."""
    write_table(_closes(spark, input_path, output_dir, input_format), os.path.join(output_dir, "closing_prices"))


def corpus_physical_lines(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> None:
    """Corpus cells cut at line feeds, one row per physical line."""
    write_table(split_physical_lines(_read_lines(spark, input_path, input_format)), os.path.join(output_dir, "corpus_physical_lines"))


def _graph_tables(spark: SparkSession, input_path: str, output_dir: str, parse, prefix: str, input_format: str = "parquet") -> None:
    parsed = parse(_read_lines(spark, input_path, input_format))
    write_table(list_rejects(parsed), os.path.join(output_dir, f"{prefix}_line_rejects"))
    lines = valid_lists(parsed)
    write_table(G.adjacency(lines), os.path.join(output_dir, f"{prefix}_adjacency"))
    write_table(G.edges_from_lists(lines), os.path.join(output_dir, f"{prefix}_edges"))


def friend_graph(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> None:
    """Friend adjacency sets, distinct edges and rejected lines of a friend line table."""
    _graph_tables(spark, input_path, output_dir, parse_friend_lines, "friend", input_format)


def contact_graph(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> None:
    """Contact adjacency sets, distinct edges and rejected lines of a contact line table."""
    _graph_tables(spark, input_path, output_dir, parse_contact_lines, "contact", input_format)


def distinct_trades(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> None:
    """A trade feed (Parquet) with re-sent copies removed, one row per trade id."""
    from quarry.operators.trades import distinct_trades as dedupe

    write_table(dedupe(spark.read.parquet(input_path)), os.path.join(output_dir, "distinct_trades"))


def trade_prior_close(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> None:
    """Every trade of a folder of tables beside the last official close before its day."""
    from quarry.operators.trades import distinct_trades as dedupe

    prices = current_closes(_closes(spark, table_path(input_path, "quote_lines"), output_dir, input_format))
    trades = dedupe(spark.read.parquet(table_path(input_path, "trades")))
    write_table(against_prior_close(trades, prices), os.path.join(output_dir, "trade_prior_close"))


def resent_delivery_audit(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> None:
    """What changed between delivered files and their re-sent copies, in numbers and line by line."""
    differences = redelivery_differences(_read_lines(spark, input_path, input_format)).checkpoint()
    write_table(redelivery_audit(differences), os.path.join(output_dir, "resent_delivery_audit"))
    write_table(changed_lines(differences), os.path.join(output_dir, "resent_delivery_changes"))


def market_beta(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> None:
    """The market's return of every date, and how each company of a quote line table moves with it."""
    returns = price_returns(current_closes(_closes(spark, input_path, output_dir, input_format))).checkpoint()
    market_path = os.path.join(output_dir, "market_returns")
    write_table(market_returns(returns), market_path)
    write_table(beta_of(returns, spark.read.parquet(market_path)), os.path.join(output_dir, "market_beta"))


def document_index(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> None:
    """The search index of a corpus line table, sorted by token, so that a lookup skips all other files."""
    index = index_of(_read_lines(spark, input_path, input_format))
    write_table(index.orderBy("token", "path"), os.path.join(output_dir, "document_index"))


def friend_cores(spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet") -> None:
    """The core number of every user of a friend line table."""
    lines = valid_lists(parse_friend_lines(_read_lines(spark, input_path, input_format)))
    edges = G.edges_from_lists(lines).checkpoint()
    write_table(G.cores(edges, G.all_users(edges, G.owners_of(lines))), os.path.join(output_dir, "friend_cores"))


def basket_rules(spark: SparkSession, tables_dir: str, output_dir: str, input_format: str = "parquet") -> None:
    """Products bought together, from a folder holding ``lineitem`` and ``part`` tables."""
    if input_format != "parquet":
        raise ValueError("basket rules read a folder of Parquet tables")
    lineitem, part = (spark.read.parquet(table_path(tables_dir, t)) for t in ("lineitem", "part"))
    write_table(rules_of(order_baskets(lineitem, part)), os.path.join(output_dir, "basket_rules"))


JOBS = {
    "person_records": person_records,
    "distinct_person_records": distinct_person_records,
    "closing_prices": closing_prices,
    "corpus_physical_lines": corpus_physical_lines,
    "friend_graph": friend_graph,
    "contact_graph": contact_graph,
    "distinct_trades": distinct_trades,
    "people_secondary_sort": people_secondary_sort,
    "people_tuple_text": people_tuple_text,
    "oldest_people": oldest_people,
    "youngest_distinct_ages": youngest_distinct_ages,
    "closing_price_moving_average": closing_price_moving_average,
    "closes_by_company": closes_by_company,
    "bigram_relative_frequency": bigram_relative_frequency,
    "common_friends": common_friends,
    "friend_suggestions": friend_suggestions,
    "friend_components": friend_components,
    "bigram_collection_drift": bigram_collection_drift,
    "company_risk": company_risk,
    "close_reconciliation": close_reconciliation,
    "collocations": collocations,
    "suggestion_backtest": suggestion_backtest,
    "friend_influence": friend_influence,
    "tuple_text_export": tuple_text_export,
    "trade_prior_close": trade_prior_close,
    "resent_delivery_audit": resent_delivery_audit,
    "market_beta": market_beta,
    "document_index": document_index,
    "friend_cores": friend_cores,
    "basket_rules": basket_rules,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry.plans.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="Parquet line table (or trade feed) to read; a folder of tables for jobs that join several")
    parser.add_argument("--output", required=True, help="folder to create for the results")
    parser.add_argument("--format", default="parquet", choices=["parquet", "text"],
                        help="input as Parquet line tables or as plain text files")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.input, args.output, input_format=args.format)


if __name__ == "__main__":
    main()
