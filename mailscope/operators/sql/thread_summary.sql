-- include: store_views
, k AS (
    SELECT *,
           nullif(trim(regexp_replace(regexp_replace(lower(subject_text), '^((re|fwd?):\s*)+', ''),
                                      '\s+', ' ', 'g')), '') AS thread_key
    FROM msg
),
people AS (
    SELECT thread_key, unnest(list_concat([sender], list_transform(to_list, lambda x: x.id),
                                          list_transform(cc_list, lambda x: x.id),
                                          list_transform(bcc_list, lambda x: x.id))) AS person
    FROM k WHERE thread_key IS NOT NULL
),
pc AS (SELECT thread_key, count(DISTINCT person) AS n_participants FROM people GROUP BY 1)
SELECT k.thread_key,
       count(DISTINCT id) AS n_messages,
       count(*) FILTER (WHERE subj_reply) AS n_replies,
       count(*) FILTER (WHERE subj_forward) AS n_forwards,
       coalesce(any_value(pc.n_participants), 0) AS n_participants,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM k LEFT JOIN pc ON k.thread_key = pc.thread_key
WHERE k.thread_key IS NOT NULL
GROUP BY 1
