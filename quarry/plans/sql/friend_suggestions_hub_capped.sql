WITH fl AS (
    SELECT *, regexp_extract(t, '^[^ \t\n\x0B\f\r]*') AS o
    FROM (SELECT *, regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS t FROM friend_lists)
),
fp AS (
    SELECT *, list_filter(list_transform(string_split(substr(t, length(o) + 1), ','),
                                         lambda x: regexp_replace(x, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')),
                          lambda x: x <> '') AS pieces
    FROM fl
),
fr AS (
    SELECT *,
        CASE
            WHEN line IS NULL THEN 'null'
            WHEN t = '' THEN 'blank'
            WHEN NOT regexp_full_match(o, '[0-9]+') OR try_cast(o AS BIGINT) IS NULL THEN 'bad_owner'
            WHEN len(list_filter(pieces, lambda x: NOT regexp_full_match(x, '[0-9]+') OR try_cast(x AS BIGINT) IS NULL)) > 0
                THEN 'bad_friend'
        END AS reason
    FROM fp
),
fv AS (
    SELECT try_cast(o AS BIGINT) AS owner, list_transform(pieces, lambda x: try_cast(x AS BIGINT)) AS friends
    FROM fr WHERE reason IS NULL
),
owners AS (SELECT DISTINCT owner AS u FROM fv),
edges AS (
    SELECT DISTINCT owner AS src, f AS dst
    FROM (SELECT owner, unnest(friends) AS f FROM fv) WHERE owner <> f
),
wedges AS (
    SELECT x.dst AS "user", y.dst AS candidate, x.src AS via
    FROM edges x JOIN edges y ON x.src = y.src AND x.dst <> y.dst
    WHERE x.src IN (SELECT src FROM edges GROUP BY src HAVING count(*) <= 1000)
),
two_hop AS (
    SELECT "user", candidate, list_sort(list(via)) AS via FROM wedges GROUP BY "user", candidate
),
sugg AS (
    SELECT t."user", t.candidate, t.via, CAST(len(t.via) AS INTEGER) AS mutual
    FROM two_hop t ANTI JOIN edges e ON e.src = t."user" AND e.dst = t.candidate
)
SELECT "user", candidate, via, mutual FROM sugg
