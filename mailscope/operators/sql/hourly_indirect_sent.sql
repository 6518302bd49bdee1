-- include: store_views
SELECT sender, CAST(hour(tstamp) AS INTEGER) AS hour, count(*) AS n
FROM dlv
WHERE NOT is_direct
GROUP BY 1, 2
