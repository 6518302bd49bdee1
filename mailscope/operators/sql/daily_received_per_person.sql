-- include: store_views
, receipts AS (
    SELECT id, receiver, min(tstamp) AS first_ts FROM dlv GROUP BY id, receiver
)
SELECT CAST(first_ts AS DATE) AS date, receiver, count(*) AS n
FROM receipts
GROUP BY 1, 2
