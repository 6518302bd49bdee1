-- include: store_views
, r AS (
    SELECT sender,
           list_distinct(list_concat(list_transform(to_list, lambda x: x.id),
                                     list_transform(cc_list, lambda x: x.id),
                                     list_transform(bcc_list, lambda x: x.id))) AS ids
    FROM msg
),
c AS (
    SELECT 'direct_receiver' AS role, ids[1] AS person, count(*) AS n
    FROM r WHERE len(ids) = 1 GROUP BY 1, 2
    UNION ALL
    SELECT 'broadcast_sender', sender, count(*)
    FROM r WHERE len(ids) >= 2 AND sender IS NOT NULL GROUP BY 1, 2
)
SELECT role, person, n
FROM c
WHERE n = (SELECT max(n) FROM c c2 WHERE c2.role = c.role)
