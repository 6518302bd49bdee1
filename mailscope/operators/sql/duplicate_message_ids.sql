-- include: store_views
SELECT id, count(*) AS n_copies, count(DISTINCT ts) AS n_instants,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM msg
WHERE id IS NOT NULL
GROUP BY 1
HAVING count(*) >= 2
