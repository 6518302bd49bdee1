-- include: file_views
SELECT path,
       list_filter([CASE WHEN nullif(v_id, '') IS NULL THEN 'missing_id' END,
                    CASE WHEN ts IS NULL THEN 'missing_timestamp' END,
                    CASE WHEN from_s IS NULL THEN 'missing_sender' END,
                    CASE WHEN dropped > 0 THEN 'dropped_recipients:' || dropped END],
                   lambda x: x IS NOT NULL) AS issues
FROM pp
WHERE nullif(v_id, '') IS NULL OR ts IS NULL OR from_s IS NULL
