WITH RECURSIVE fl AS (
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
links AS (SELECT src AS x, dst AS y FROM edges UNION SELECT dst, src FROM edges UNION SELECT u, u FROM owners),
reached AS (
    SELECT x AS "user", x AS label FROM links GROUP BY x HAVING min(y) >= x
    UNION
    SELECT l.y, r.label FROM reached r JOIN links l ON l.x = r."user" WHERE r.label < l.y
),
labelled AS (SELECT "user", min(label) AS component FROM reached GROUP BY "user")
SELECT "user", component, count(*) OVER (PARTITION BY component) AS size FROM labelled
