-- include: usable_views
, posts AS (
    SELECT *, list_sort(named) AS members FROM use
)
SELECT p.id,
       CASE WHEN len(members) <= 2 THEN 'direct' ELSE 'channel' END AS kind,
       members,
       list_sort(list_filter(blind, lambda x: NOT list_contains(members, x))) AS watchers,
       row_number() OVER (PARTITION BY members ORDER BY ts, p.id) AS position,
       CASE WHEN thread_key IS NULL THEN p.id
            ELSE first_value(p.id) OVER (PARTITION BY members, thread_key ORDER BY ts, p.id) END AS thread_id,
       sender,
       ts AS "timestamp",
       s.body.text AS text
FROM posts p JOIN mail_store s ON s.path = p.path
