-- include: store_views
SELECT receiver, CAST(hour(tstamp) AS INTEGER) AS hour, count(*) AS n
FROM dlv
WHERE is_direct
GROUP BY 1, 2
