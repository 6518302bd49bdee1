-- include: store_views
SELECT CAST(hour(ts) AS INTEGER) AS hour, CAST(sum(slots) AS BIGINT) AS receive_count
FROM cls
GROUP BY 1
