-- include: store_views
SELECT sender, receiver, count(*) AS n
FROM (SELECT DISTINCT sender, receiver, id FROM dlv)
GROUP BY 1, 2
ORDER BY n DESC, sender ASC NULLS LAST, receiver ASC NULLS LAST
LIMIT 10
