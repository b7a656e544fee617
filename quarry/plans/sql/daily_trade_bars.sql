WITH dt AS (
    SELECT * FROM trades QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY received_at) = 1
),
bars AS (
    SELECT ticker, CAST(timezone('UTC', ts) AS DATE) AS day,
        first(price ORDER BY ts, trade_id) AS open, max(price) AS high, min(price) AS low,
        last(price ORDER BY ts, trade_id) AS close, count(*) AS trades,
        CAST(coalesce(sum(qty), 0) AS BIGINT) AS volume
    FROM dt WHERE price IS NOT NULL GROUP BY ticker, day
)
SELECT * FROM bars
