WITH dt AS (
    SELECT * FROM trades QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY received_at) = 1
)
SELECT trade_id, ticker, ts, price, qty, venue, received_at FROM dt
