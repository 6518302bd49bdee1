-- include: response_views
, sent AS (
    SELECT sender, count(*) AS originals FROM w WHERE len(words) > 0 AND len(rcpts) > 0 GROUP BY 1
),
ans AS (SELECT sender, count(*) AS answered FROM matched GROUP BY 1)
SELECT s.sender, s.originals, coalesce(a.answered, 0) AS answered,
       CAST(round(CAST(coalesce(a.answered, 0) AS DECIMAL(38, 10)) * 100 / s.originals, 4) AS DOUBLE) AS pct_answered
FROM sent s LEFT JOIN ans a ON s.sender = a.sender
