-- include: store_views
SELECT count(*) FILTER (WHERE receiver_type = 'bcc') AS bcc_count, count(*) AS total_count
FROM dlv
