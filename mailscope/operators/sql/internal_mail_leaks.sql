-- include: usable_views
, m AS (
    SELECT id, sender, ts, thread_key, coalesce(sender_domain, '') AS domain,
           list_concat([sender], list_transform(receivers, lambda x: x.id)) AS people,
           list_distinct(list_transform(receivers, lambda x: coalesce(x.domain, ''))) AS domains,
           coalesce(subj_reply, false) OR coalesce(subj_forward, false)
               OR coalesce(regexp_matches(lower(trim(subject_text)), '^(re|fwd?):'), false) AS passed_on
    FROM use WHERE thread_key IS NOT NULL
),
steps AS (
    SELECT a.id AS a, b.id AS b
    FROM m a JOIN m b ON a.thread_key = b.thread_key AND b.ts > a.ts AND b.passed_on
                     AND list_contains(a.people, b.sender)
),
chains AS (
    WITH RECURSIVE c AS (
        SELECT id AS start, id AS reached, 0 AS n FROM m WHERE domain <> '' AND domains = [domain]
        UNION
        SELECT start, b, n + 1 FROM c JOIN steps ON reached = a
    )
    SELECT start, reached, min(n) AS n FROM c GROUP BY ALL
)
SELECT a.id, a.domain, b.id AS leak_id, b.sender AS leaked_by, b.ts AS left_at, CAST(n AS INTEGER) AS n_steps
FROM chains JOIN m a ON start = a.id JOIN m b ON reached = b.id
WHERE len(list_filter(b.domains, lambda d: d <> a.domain)) > 0
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY b.ts, b.id) = 1
