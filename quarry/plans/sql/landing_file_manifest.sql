SELECT 'person_lines' AS source, path, max(landed_at) AS landed_at, count(*) AS lines,
    count(*) FILTER (WHERE line IS NULL) AS null_lines, max(line_no) AS max_line_no
FROM person_lines GROUP BY path
UNION ALL
SELECT 'quote_lines' AS source, path, max(landed_at) AS landed_at, count(*) AS lines,
    count(*) FILTER (WHERE line IS NULL) AS null_lines, max(line_no) AS max_line_no
FROM quote_lines GROUP BY path
UNION ALL
SELECT 'corpus_lines' AS source, path, max(landed_at) AS landed_at, count(*) AS lines,
    count(*) FILTER (WHERE line IS NULL) AS null_lines, max(line_no) AS max_line_no
FROM corpus_lines GROUP BY path
UNION ALL
SELECT 'friend_lists' AS source, path, max(landed_at) AS landed_at, count(*) AS lines,
    count(*) FILTER (WHERE line IS NULL) AS null_lines, max(line_no) AS max_line_no
FROM friend_lists GROUP BY path
UNION ALL
SELECT 'contact_lists' AS source, path, max(landed_at) AS landed_at, count(*) AS lines,
    count(*) FILTER (WHERE line IS NULL) AS null_lines, max(line_no) AS max_line_no
FROM contact_lists GROUP BY path
