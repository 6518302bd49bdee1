-- include: store_views
, lat AS (
    SELECT id, subject_text, CAST(epoch_ms(ts) - epoch_ms(sent_at) AS BIGINT) AS rt
    FROM msg
    WHERE subj_reply AND sent_at IS NOT NULL
)
SELECT id, subject_text, rt AS response_time_in_millis
FROM lat
WHERE rt IS NOT NULL AND rt >= 0
ORDER BY rt ASC, id ASC NULLS LAST, subject_text ASC NULLS LAST
LIMIT 5
