-- include: store_views
SELECT count(attachment) AS attachment_count, count(*) AS total_count FROM msg
