-- include: response_views
, edges AS (
    SELECT original_id AS a, response_id AS b FROM matched
    UNION SELECT response_id, original_id FROM matched
),
nodes AS (SELECT DISTINCT id FROM msg WHERE id IS NOT NULL),
reach AS (
    WITH RECURSIVE r(n, m) AS (
        SELECT id, id FROM nodes
        UNION
        SELECT r.n, e.b FROM r JOIN edges e ON r.m = e.a
    )
    SELECT n, min(m) AS thread_id FROM r GROUP BY n
),
sized AS (
    SELECT n AS id, thread_id, count(*) OVER (PARTITION BY thread_id) AS thread_size FROM reach
),
roles AS (
    SELECT s.thread_id, d.sender AS person, 1 AS sent, 0 AS received
    FROM dd d JOIN sized s ON d.id = s.id WHERE s.thread_size >= 2
    UNION ALL
    SELECT s.thread_id, unnest(list_distinct(list_concat(list_transform(d.to_list, lambda x: x.id),
                                                         list_transform(d.cc_list, lambda x: x.id),
                                                         list_transform(d.bcc_list, lambda x: x.id)))),
           0, 1
    FROM dd d JOIN sized s ON d.id = s.id WHERE s.thread_size >= 2
)
SELECT thread_id, person, CAST(sum(sent) AS BIGINT) AS sent, CAST(sum(received) AS BIGINT) AS received
FROM roles
WHERE person IS NOT NULL
GROUP BY 1, 2
