-- include: store_views
SELECT CAST(ts AS DATE) AS date, CAST(sum(slots) AS BIGINT) AS receive_count
FROM cls
GROUP BY 1
