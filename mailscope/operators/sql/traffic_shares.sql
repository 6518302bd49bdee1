-- include: store_views
, d AS (
    SELECT count(*) FILTER (WHERE receiver_type = 'bcc') AS bcc,
           count(*) AS total,
           count(*) FILTER (WHERE sender_domain = receiver_domain) AS same,
           count(*) FILTER (WHERE sender_domain <> receiver_domain) AS diff
    FROM dlv
),
m AS (SELECT count(attachment) AS att, count(*) AS total FROM msg),
r AS (
    SELECT 'bcc' AS metric, bcc AS part, total FROM d
    UNION ALL SELECT 'cross_domain', diff, same + diff FROM d
    UNION ALL SELECT 'attachment', att, total FROM m
)
SELECT metric, CAST(part AS BIGINT) AS part, CAST(total AS BIGINT) AS total,
       CASE WHEN total = 0 THEN NULL
            ELSE CAST(round(CAST(part AS DECIMAL(38, 10)) * 100 / total, 4) AS DOUBLE) END AS pct
FROM r
