-- include: store_views
SELECT sender, CAST(sum(slots) AS BIGINT) AS indirect_count
FROM cls
WHERE NOT raw_direct
GROUP BY 1
ORDER BY indirect_count DESC, sender ASC NULLS LAST
