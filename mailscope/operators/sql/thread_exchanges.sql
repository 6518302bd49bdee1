-- include: store_views
, k AS (
    SELECT id,
           nullif(trim(regexp_replace(regexp_replace(lower(subject_text), '^((re|fwd?):\s*)+', ''),
                                      '\s+', ' ', 'g')), '') AS thread_key
    FROM msg
)
SELECT thread_key, count(DISTINCT id) AS n
FROM k WHERE thread_key IS NOT NULL
GROUP BY 1
ORDER BY n DESC, thread_key ASC
LIMIT 10
