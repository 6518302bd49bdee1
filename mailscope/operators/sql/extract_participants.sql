-- include: file_views
SELECT path, from_s AS "from", to_s AS "to", cc_s AS cc, bcc_s AS bcc, dropped FROM pp
