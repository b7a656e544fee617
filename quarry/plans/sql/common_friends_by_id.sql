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
SELECT a, b, coalesce(common, CAST([] AS BIGINT[])) AS common FROM common
