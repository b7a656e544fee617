WITH phys AS (
    SELECT line_id, path, line_no, unnest(pl) AS text, CAST(unnest(range(1, len(pl) + 1)) AS INTEGER) AS sub_no
    FROM (SELECT *, string_split_regex(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, '\r?\n') AS pl FROM corpus_lines WHERE line IS NOT NULL)
)
SELECT line_id, path, line_no, sub_no, text FROM phys
