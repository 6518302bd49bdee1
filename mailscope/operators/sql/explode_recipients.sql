-- include: store_views
SELECT id, charset, content_type, tstamp, subject, sender, sender_domain, receiver,
       receiver_domain, receiver_type, is_direct, is_reply, is_forward, has_attachment,
       origin_tstamp
FROM dlv
