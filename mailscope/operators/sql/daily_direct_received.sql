-- include: store_views
SELECT receiver, CAST(tstamp AS DATE) AS date, count(*) AS n
FROM dlv
WHERE is_direct
GROUP BY 1, 2
