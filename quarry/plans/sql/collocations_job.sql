WITH phys AS (
    SELECT line_id, path, line_no, unnest(pl) AS text, CAST(unnest(range(1, len(pl) + 1)) AS INTEGER) AS sub_no
    FROM (SELECT *, string_split_regex(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, '\r?\n') AS pl FROM corpus_lines WHERE line IS NOT NULL)
),
toks AS (
    SELECT line_id, sub_no, path, regexp_extract_all(text, '[^ \t\n\x0B\f\r]+') AS t FROM phys
),
occ AS (
    SELECT line_id, sub_no, path, CAST(i AS INTEGER) AS pos, t[i] AS w1, t[i + 1] AS w2
    FROM (SELECT *, unnest(range(1, len(t))) AS i FROM toks WHERE len(t) >= 2)
),
counts AS (SELECT w1, w2, count(*) AS n FROM occ GROUP BY w1, w2),
margins AS (
    SELECT w1, w2, n, CAST(sum(n) OVER (PARTITION BY w1) AS DOUBLE) AS r, CAST(sum(n) OVER (PARTITION BY w2) AS DOUBLE) AS c,
        CAST(sum(n) OVER () AS DOUBLE) AS total
    FROM counts
),
scored AS (
    SELECT w1, w2, n, r * c / total AS expected, 2 * (
        n * ln(n * total / (r * c))
        + CASE WHEN r > n THEN (r - n) * ln((r - n) * total / (r * (total - c))) ELSE 0 END
        + CASE WHEN c > n THEN (c - n) * ln((c - n) * total / ((total - r) * c)) ELSE 0 END
        + CASE WHEN total - r - c + n > 0
               THEN (total - r - c + n) * ln((total - r - c + n) * total / ((total - r) * (total - c))) ELSE 0 END) AS score
    FROM margins
)
SELECT w1, w2, n, expected, score FROM scored WHERE n > expected AND score >= 10.83
