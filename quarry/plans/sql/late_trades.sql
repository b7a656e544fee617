WITH dt AS (
    SELECT * FROM trades QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY received_at) = 1
)
SELECT trade_id, ticker, ts, received_at, (epoch_us(received_at) - epoch_us(ts)) / 1000000.0 AS lag_seconds
FROM dt WHERE epoch_us(received_at) - epoch_us(ts) > 60000000
