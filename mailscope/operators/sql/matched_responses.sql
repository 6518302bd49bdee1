-- include: response_views
SELECT original_id, response_id, sender, responder, response_time_in_millis
FROM matched
ORDER BY response_time_in_millis, original_id
LIMIT 5
