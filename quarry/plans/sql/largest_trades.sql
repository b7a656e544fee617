WITH dt AS (
    SELECT * FROM trades QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY received_at) = 1
)
SELECT CAST(r AS INTEGER) AS rank, trade_id, ticker, ts, price, qty, notional FROM (
    SELECT *, price * qty AS notional, row_number() OVER (ORDER BY price * qty DESC, trade_id) AS r
    FROM dt WHERE price IS NOT NULL AND qty IS NOT NULL
) WHERE r <= 10
