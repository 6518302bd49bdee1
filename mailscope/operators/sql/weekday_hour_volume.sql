-- include: store_views
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
       count(*) AS messages, CAST(sum(slots) AS BIGINT) AS receive_count
FROM cls
WHERE ts IS NOT NULL
GROUP BY 1, 2
