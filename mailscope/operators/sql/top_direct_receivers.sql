-- include: store_views
SELECT to_list[1].id AS receiver, count(*) AS direct_count
FROM cls
WHERE raw_direct
GROUP BY 1
ORDER BY direct_count DESC, receiver ASC NULLS LAST
