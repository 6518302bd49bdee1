-- include: store_views
SELECT s.path,
       struct_pack(id := s.header.id, "timestamp" := m.ts, "from" := s.header."from",
                   "to" := s.header."to", cc := s.header.cc, bcc := s.header.bcc,
                   subject := s.header.subject, content_type := s.header.content_type,
                   charset := s.header.charset, attachment := s.header.attachment) AS header,
       struct_pack(text := s.body.text, sent_at := m.sent_at) AS body
FROM mail_store s JOIN msg m ON s.path = m.path
