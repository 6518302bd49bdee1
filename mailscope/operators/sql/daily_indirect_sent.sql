-- include: store_views
SELECT sender, CAST(tstamp AS DATE) AS date, count(*) AS n
FROM dlv
WHERE NOT is_direct
GROUP BY 1, 2
