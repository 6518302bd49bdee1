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
)
SELECT n AS id, thread_id, count(*) OVER (PARTITION BY thread_id) AS thread_size FROM reach
