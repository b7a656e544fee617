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
wedges AS (
    SELECT x.dst AS "user", y.dst AS candidate, x.src AS via
    FROM edges x JOIN edges y ON x.src = y.src AND x.dst <> y.dst
),
two_hop AS (
    SELECT "user", candidate, list_sort(list(via)) AS via FROM wedges GROUP BY "user", candidate
),
sugg AS (
    SELECT t."user", t.candidate, t.via, CAST(len(t.via) AS INTEGER) AS mutual
    FROM two_hop t ANTI JOIN edges e ON e.src = t."user" AND e.dst = t.candidate
),
users AS (SELECT u FROM owners UNION SELECT dst FROM edges)
SELECT u AS "user",
    coalesce(m, map_from_entries(CAST([] AS STRUCT(k VARCHAR, v VARCHAR[])[]))) AS suggestions
FROM users LEFT JOIN (
    SELECT "user", map_from_entries(list((candidate, via) ORDER BY candidate)) AS m FROM sugg GROUP BY "user"
) s ON s."user" = users.u
