-- include: file_views
SELECT path, ts AS "timestamp", modified_at,
       CAST(floor((epoch_us(modified_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS delay_seconds
FROM tm
WHERE ts IS NOT NULL
  AND CAST(floor((epoch_us(modified_at) - epoch_us(ts)) / 1000000) AS BIGINT) > 86400
