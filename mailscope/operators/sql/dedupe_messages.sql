-- include: store_views
, dd AS (
    SELECT path, ts, sent_at FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts ASC NULLS LAST, path) AS rn
        FROM msg WHERE id IS NOT NULL
    ) WHERE rn = 1
    UNION ALL
    SELECT path, ts, sent_at FROM msg WHERE id IS NULL
)
SELECT s.path,
       struct_pack(id := s.header.id, "timestamp" := dd.ts, "from" := s.header."from",
                   "to" := s.header."to", cc := s.header.cc, bcc := s.header.bcc,
                   subject := s.header.subject, content_type := s.header.content_type,
                   charset := s.header.charset, attachment := s.header.attachment) AS header,
       struct_pack(text := s.body.text, sent_at := dd.sent_at) AS body
FROM mail_store s JOIN dd ON s.path = dd.path
