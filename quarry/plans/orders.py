"""Queries over customers and their orders: value by region, segment and year, customer ranking, products bought together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.dominance import ahead_in_both
from quarry.operators.joins import join_bounded
from quarry.sources.lines import table_path

PLACES = ((), ("region",), ("region", "nation"))
DIMENSIONS = ("region", "nation", "segment", "year")
# log2 of the HyperLogLog sketch size (relative standard error about 0.3%)
SKETCH_LG_K = 16
# a set of products is frequent when one in so many baskets holds it
BASKETS_PER_SET = 1000


def value_cube(orders: DataFrame) -> DataFrame:
    """``level``, the dimensions, ``orders``, ``value``, ``customers`` at twelve levels of detail.

    ``orders`` has ``region, nation, segment, year, value, customer``. It is read once, into the
    finest groups; subtotals add those up. Distinct customers are estimated from sketches,
    which merge upwards where plain counts would count a customer several times.
    """
    finest = orders.groupBy(*DIMENSIONS).agg(
        F.count("*").alias("orders"), F.sum("value").alias("value"), F.hll_sketch_agg("customer", SKETCH_LG_K).alias("sketch"))
    levels = [[*place, *segment, *year] for place in PLACES for segment in ((), ("segment",)) for year in ((), ("year",))]
    cube = finest.groupingSets([[F.col(c) for c in level] for level in levels], *[F.col(c) for c in DIMENSIONS]).agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS]).alias("level"),
        F.sum("orders").alias("orders"), F.sum("value").alias("value"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"))
    return cube.select("level", *DIMENSIONS, "orders", "value", "customers")


def order_value_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order value and active customers by region, nation, segment and year, with all subtotals."""
    orders, customer, nation, region = (spark.read.parquet(table_path(tables_dir, t)) for t in ("orders", "customer", "nation", "region"))
    places = nation.join(region, nation.n_regionkey == region.r_regionkey, "left").select(
        F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("nation"), F.col("r_name").alias("region"))
    owners = join_bounded(customer.select("c_custkey", "c_nationkey", F.col("c_mktsegment").alias("segment")), places, "c_nationkey", "left")
    rows = orders.join(owners, orders.o_custkey == owners.c_custkey, "left")
    return value_cube(rows.select("region", "nation", "segment", F.year("o_orderdate").alias("year"), F.col("o_totalprice").alias("value"),
                                  F.col("o_custkey").alias("customer")))


def outranked(customers: DataFrame) -> DataFrame:
    """``customers`` with ``outranked_by``: how many of their segment have a higher balance and more orders.

    Null for customers without a segment or balance, who outrank nobody either.
    """
    ranked = customers.where("c_mktsegment IS NOT NULL AND c_acctbal IS NOT NULL AND NOT isnan(c_acctbal)")
    ahead = ahead_in_both(ranked, "c_mktsegment", "c_acctbal", "orders").withColumnRenamed("ahead", "outranked_by")
    return customers.join(ahead, ["c_mktsegment", "c_acctbal", "orders"], "left").select(
        "c_custkey", "c_mktsegment", "c_acctbal", "orders", "outranked_by")


def customers_outranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, how many others of the segment have both a higher balance and more orders."""
    customer = spark.read.parquet(table_path(tables_dir, "customer")).select("c_custkey", "c_mktsegment", F.col("c_acctbal").cast("double").alias("c_acctbal"))
    counts = spark.read.parquet(table_path(tables_dir, "orders")).groupBy(F.col("o_custkey").alias("c_custkey")).agg(F.count("*").alias("orders"))
    return outranked(customer.join(counts, "c_custkey", "left").withColumn("orders", F.coalesce("orders", F.lit(0))))


def frequent_sets(baskets: DataFrame, least: int) -> DataFrame:
    """``items, n``: sets of one or more products that at least ``least`` baskets hold, and how many do.

    ``baskets`` has one array ``items`` for each basket, ascending and without repeats. Sets grow by
    one product a round, and only those that are frequent go on. They are counted in each task
    before they are shuffled, so what travels grows with the number of different sets.
    """
    grown = baskets.select("items", F.posexplode("items").alias("_at", "_last")).select("items", "_at", F.array("_last").alias("_set"))
    found = []
    while True:
        sets = grown.groupBy("_set").agg(F.count("*").alias("n")).where(F.col("n") >= least).checkpoint()
        found.append(sets.select(F.col("_set").alias("items"), "n"))
        if sets.isEmpty():
            return reduce(DataFrame.union, found)
        going_on = join_bounded(grown, sets.select("_set"), "_set", "left_semi").select("_set", "_at", "items")
        grown = going_on.select("items", "_set", F.col("_at").alias("_before"), F.posexplode("items").alias("_at", "_last")).where(
            "_at > _before").select("items", "_at", F.concat("_set", F.array("_last")).alias("_set"))


def basket_rules(lines: DataFrame) -> DataFrame:
    """``antecedent, consequent, baskets, confidence, lift``: products that lead to one more in the same basket.

    ``lines`` has ``basket, product``; repeats count once and null products are left out. Every
    set of two or more products that at least one in ``BASKETS_PER_SET`` baskets holds gives a
    rule for each of its products. Only frequent products are gathered into baskets, of which
    there are at most ``BASKETS_PER_SET`` times those in an average basket.
    """
    held = lines.where("product IS NOT NULL").select("basket", "product").distinct().checkpoint()
    total = held.select("basket").distinct().count()
    least = max(1, -(-total // BASKETS_PER_SET))
    frequent = held.groupBy("product").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("product")
    baskets = join_bounded(held, frequent, "product").groupBy("basket").agg(F.array_sort(F.collect_list("product")).alias("items")).checkpoint()
    sets = frequent_sets(baskets, least)
    rules = sets.where(F.size("items") > 1).select("items", F.col("n").alias("baskets"), F.explode("items").alias("consequent")).select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "baskets")
    without = sets.select(F.col("items").alias("antecedent"), F.col("n").alias("_without"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n").alias("_alone"))
    confidence = F.col("baskets") / F.col("_without")
    return rules.join(without, "antecedent").join(alone, "consequent").select(
        "antecedent", "consequent", "baskets", confidence.alias("confidence"), (confidence * total / F.col("_alone")).alias("lift"))


def order_baskets(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """``basket, product``: the names of the parts in each order."""
    return lineitem.join(part, lineitem.l_partkey == part.p_partkey).select(F.col("l_orderkey").alias("basket"), F.col("p_name").alias("product"))


def basket_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products are bought together, as rules from some products to one more."""
    return basket_rules(order_baskets(*(spark.read.parquet(table_path(tables_dir, t)) for t in ("lineitem", "part"))))
