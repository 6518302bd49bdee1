-- include: store_views
SELECT count(*) FILTER (WHERE sender_domain = receiver_domain) AS same_domain,
       count(*) FILTER (WHERE sender_domain <> receiver_domain) AS different_domain
FROM dlv
