WITH counted AS (
    SELECT c_custkey, c_mktsegment, c_acctbal, (SELECT count(*) FROM orders WHERE o_custkey = c_custkey) AS orders
    FROM customer
)
SELECT c_custkey, c_mktsegment, c_acctbal, orders,
    CASE WHEN c_mktsegment IS NOT NULL AND NOT isnan(c_acctbal) THEN (
        SELECT count(*) FROM counted b
        WHERE b.c_mktsegment = a.c_mktsegment AND NOT isnan(b.c_acctbal) AND b.c_acctbal > a.c_acctbal AND b.orders > a.orders
    ) END AS outranked_by
FROM counted a
