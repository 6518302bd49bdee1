-- include: store_views
SELECT charset, count(*) AS n
FROM (SELECT DISTINCT id, charset FROM dlv)
GROUP BY 1
ORDER BY n DESC, charset ASC NULLS LAST
LIMIT 10
