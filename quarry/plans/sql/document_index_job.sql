WITH found AS (
    SELECT token, path, count(*) AS n
    FROM (SELECT path, unnest(regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')) AS token FROM corpus_lines)
    GROUP BY token, path
)
SELECT token, path, n, count(*) OVER (PARTITION BY token) AS documents,
    n * ln((SELECT count(DISTINCT path) FROM found) / count(*) OVER (PARTITION BY token)) AS weight
FROM found
