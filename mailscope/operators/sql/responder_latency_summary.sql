-- include: response_views
SELECT responder, count(*) AS n, min(response_time_in_millis) AS min_ms,
       CAST(avg(response_time_in_millis) AS DOUBLE) AS avg_ms, max(response_time_in_millis) AS max_ms
FROM matched
GROUP BY 1
