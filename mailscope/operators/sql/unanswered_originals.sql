-- include: response_views
SELECT w.sender, CAST(date_trunc('month', w.ts) AS DATE) AS month, count(*) AS unanswered
FROM w
WHERE len(w.words) > 0 AND len(w.rcpts) > 0
  AND w.id NOT IN (SELECT original_id FROM matched)
GROUP BY 1, 2
