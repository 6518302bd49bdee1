-- include: store_views
, g AS (
    SELECT sender_domain,
           count(*) FILTER (WHERE sender_domain = receiver_domain) AS same_domain,
           count(*) FILTER (WHERE sender_domain <> receiver_domain) AS different_domain
    FROM dlv WHERE sender_domain IS NOT NULL GROUP BY 1
)
SELECT sender_domain, same_domain, different_domain,
       CASE WHEN same_domain + different_domain = 0 THEN NULL
            ELSE CAST(round(CAST(different_domain AS DECIMAL(38, 10)) * 100
                            / (same_domain + different_domain), 4) AS DOUBLE) END AS pct_outside
FROM g
