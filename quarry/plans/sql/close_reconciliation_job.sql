WITH split AS (
    SELECT *, regexp_replace(pc[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS px
    FROM (SELECT *, string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS pc FROM quote_lines)
),
parsed AS (
    SELECT line_id, path, line_no, landed_at, line, pc,
        pc[1] AS company,
        CASE WHEN regexp_full_match(pc[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(pc[2] AS DATE) END AS date,
        CASE WHEN regexp_full_match(px, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR px = 'NaN'
             THEN try_cast(px AS DOUBLE) END AS price
    FROM split
),
quotes AS (
    SELECT *,
        CASE
            WHEN line IS NULL THEN 'null'
            WHEN len(pc) < 3 THEN 'too_few_fields'
            WHEN company = '' THEN 'empty_company'
            WHEN date IS NULL THEN 'bad_date'
            WHEN price IS NULL THEN 'bad_price'
        END AS reason
    FROM parsed
),
closes AS (
    SELECT line_id, landed_at, company, date, price FROM quotes WHERE reason IS NULL
),
current_prices AS (
    SELECT company, date,
        arg_max(price, (landed_at, line_id)) AS price,
        arg_max(line_id, (landed_at, line_id)) AS line_id,
        max(landed_at) AS landed_at,
        count(*) AS versions
    FROM closes GROUP BY company, date
),
dt AS (
    SELECT * FROM trades QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY received_at) = 1
),
bars AS (
    SELECT ticker, CAST(timezone('UTC', ts) AS DATE) AS day,
        first(price ORDER BY ts, trade_id) AS open, max(price) AS high, min(price) AS low,
        last(price ORDER BY ts, trade_id) AS close, count(*) AS trades,
        CAST(coalesce(sum(qty), 0) AS BIGINT) AS volume
    FROM dt WHERE price IS NOT NULL GROUP BY ticker, day
)
SELECT coalesce(b.ticker, p.company) AS ticker, coalesce(b.day, p.date) AS day,
    b.close AS trade_close, p.price AS vendor_close, b.close - p.price AS gap
FROM bars b FULL JOIN current_prices p ON b.ticker = p.company AND b.day = p.date
