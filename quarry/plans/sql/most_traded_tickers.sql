WITH per AS (SELECT ticker, count(DISTINCT trade_id) AS trades FROM trades GROUP BY ticker)
SELECT CAST(r AS INTEGER) AS rank, ticker, trades, trades / (SELECT sum(trades) FROM per) AS share FROM (
    SELECT *, row_number() OVER (ORDER BY trades DESC, ticker) AS r FROM per
) WHERE r <= 10
