-- include: store_views
SELECT sender_domain, receiver_domain, count(*) AS n
FROM dlv
WHERE sender_domain IS NOT NULL AND sender_domain <> receiver_domain
GROUP BY 1, 2
