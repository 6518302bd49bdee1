-- include: store_views
SELECT path, id, subject_text,
       CAST(epoch_ms(ts) - epoch_ms(sent_at) AS BIGINT) AS response_time_in_millis
FROM msg
WHERE subj_reply AND sent_at IS NOT NULL
