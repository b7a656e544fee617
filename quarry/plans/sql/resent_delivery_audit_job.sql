WITH resent AS (
    SELECT DISTINCT path, regexp_replace(path, '(^|/)resent/([^/]*)$', '\1\2') AS original
    FROM quote_lines WHERE regexp_matches(path, '(^|/)resent/[^/]*$')
),
both_files AS (
    SELECT r.path, q.line, 1 AS resent FROM resent r JOIN quote_lines q ON q.path = r.path
    UNION ALL
    SELECT r.path, q.line, 0 FROM resent r JOIN quote_lines q ON q.path = r.original
),
texts AS (
    SELECT path, line, count(*) FILTER (resent = 0) AS o, count(*) FILTER (resent = 1) AS r FROM both_files GROUP BY path, line
)
SELECT path, CAST(sum(o) AS BIGINT) AS original_lines, CAST(sum(r) AS BIGINT) AS resent_lines, CAST(sum(least(o, r)) AS BIGINT) AS unchanged,
    CAST(sum(o - least(o, r)) AS BIGINT) AS removed, CAST(sum(r - least(o, r)) AS BIGINT) AS added
FROM texts GROUP BY path
