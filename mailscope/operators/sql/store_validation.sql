-- include: store_views
, raw AS (
    SELECT m.*, s.header."to" IS NULL OR s.header.cc IS NULL OR s.header.bcc IS NULL AS null_lists,
           count(*) OVER (PARTITION BY m.id) AS id_rows
    FROM msg m JOIN mail_store s ON m.path = s.path
)
SELECT count(*) AS total,
       count(*) FILTER (WHERE id IS NULL) AS null_id,
       count(*) FILTER (WHERE ts IS NULL) AS bad_timestamp,
       count(*) FILTER (WHERE sender IS NULL) AS null_sender,
       count(*) FILTER (WHERE len(to_list) + len(cc_list) + len(bcc_list) = 0) AS no_recipients,
       count(*) FILTER (WHERE null_lists) AS null_lists,
       count(*) FILTER (WHERE no_subject) AS null_subject,
       count(*) FILTER (WHERE id IS NOT NULL AND id_rows >= 2) AS repeated_id,
       count(*) FILTER (WHERE list_contains(list_concat(list_transform(to_list, lambda x: x.id),
                                                       list_transform(cc_list, lambda x: x.id),
                                                       list_transform(bcc_list, lambda x: x.id)), sender))
           AS self_mail
FROM raw
