-- include: store_views
, pairs AS (
    SELECT DISTINCT sender, receiver FROM dlv WHERE sender IS NOT NULL AND receiver IS NOT NULL
),
edges AS (
    SELECT sender AS a, receiver AS b FROM pairs WHERE sender <> receiver
    UNION SELECT receiver, sender FROM pairs WHERE sender <> receiver
),
nodes AS (SELECT sender AS id FROM pairs UNION SELECT receiver FROM pairs),
reach AS (
    WITH RECURSIVE r(n, m) AS (
        SELECT id, id FROM nodes
        UNION
        SELECT r.n, e.b FROM r JOIN edges e ON r.m = e.a
    )
    SELECT n, min(m) AS component FROM r GROUP BY n
)
SELECT n AS address, component, count(*) OVER (PARTITION BY component) AS component_size
FROM reach
