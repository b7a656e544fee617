WITH cl AS (
    SELECT *,
        CASE WHEN c > 0 THEN left(line, c - 1) ELSE line END AS oraw,
        CASE WHEN c > 0 THEN substr(line, c + 1) ELSE '' END AS lraw
    FROM (SELECT *, instr(line, ',') AS c FROM contact_lists)
),
cr AS (
    SELECT *, regexp_replace(oraw, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS owner,
        list_filter(string_split_regex(lraw, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS friends,
        CASE
            WHEN line IS NULL THEN 'null'
            WHEN regexp_full_match(line, '[ \t\n\x0B\f\r]*') THEN 'blank'
            WHEN regexp_replace(oraw, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') = '' THEN 'empty_owner'
        END AS reason
    FROM cl
),
fv AS (SELECT owner, friends FROM cr WHERE reason IS NULL),
owners AS (SELECT DISTINCT owner AS u FROM fv),
edges AS (
    SELECT DISTINCT owner AS src, f AS dst
    FROM (SELECT owner, unnest(friends) AS f FROM fv) WHERE owner <> f
),
pairs AS (
    SELECT least(src, dst) AS a, greatest(src, dst) AS b, count(*) = 2 AS both
    FROM edges GROUP BY 1, 2
),
common AS (
    SELECT p.a, p.b, list_sort(list(x.dst) FILTER (WHERE y.dst IS NOT NULL)) AS common
    FROM pairs p
    LEFT JOIN edges x ON x.src = p.a
    LEFT JOIN edges y ON y.src = p.b AND y.dst = x.dst
    GROUP BY p.a, p.b
)
SELECT a, b, coalesce(common, CAST([] AS VARCHAR[])) AS common FROM common
