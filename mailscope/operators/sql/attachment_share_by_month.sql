-- include: store_views
SELECT CAST(date_trunc('month', ts) AS DATE) AS month,
       count(attachment) AS attachment_count, count(*) AS total_count
FROM msg
GROUP BY 1
