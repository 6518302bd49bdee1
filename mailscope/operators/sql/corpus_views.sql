-- include: file_views
-- Accepted messages of the current files, in the store's nested shape.
, names AS (
    SELECT string_agg(regexp_escape(name), '|') AS alt FROM parser_rules WHERE kind IN ('keyword', 'skip')
),
q AS (
    SELECT pp.*,
           regexp_replace(body_raw, '^(?:(?:[ \t]*|(?i:(?:' || names.alt || ')):[^\n]*)(?:\n|$))*', '') AS text,
           CASE WHEN contains(body_raw, '-----Original Message-----') THEN
               regexp_extract(body_raw,
                   '-----Original Message-----[^\n]*((?:\n[ \t\v\f\r]*[^ \t\n\v\f\r][^\n]*)*)', 1)
           END AS blk
    FROM pp, names
),
qs AS (
    SELECT *,
           CASE WHEN regexp_matches(blk, '(?im)^sent:[ \t]*([^\n]*)$')
                THEN regexp_replace(regexp_extract(blk, '(?im)^sent:[ \t]*([^\n]*)$', 1), '^[ \t]+|[ \t]+$', '', 'g')
           END AS sent
    FROM q
),
qg AS (
    SELECT *,
           regexp_extract(trim(sent), '^[A-Za-z]+,[ \t]*([A-Za-z]+)[ \t]+(\d{1,2}),[ \t]*(\d{4})[ \t]+(\d{1,2}):(\d{2})[ \t]*([AaPp][Mm])$',
                          ['mon', 'd', 'y', 'h', 'mi', 'ap']) AS lg,
           regexp_extract(trim(sent), '^[A-Za-z]{3}[ \t]+(\d{1,2})/(\d{1,2})/(\d{4})[ \t]+(\d{1,2}):(\d{2})[ \t]*([AaPp][Mm])$',
                          ['mo', 'd', 'y', 'h', 'mi', 'ap']) AS sg
    FROM qs
),
corpus AS (
    SELECT path,
           struct_pack(
               id := nullif(v_id, ''),
               "timestamp" := ts,
               "from" := from_s,
               "to" := to_s, cc := cc_s, bcc := bcc_s,
               subject := CASE WHEN v_subject IS NOT NULL THEN {
                   'text': regexp_replace(regexp_replace(v_subject, '(?i)^(re|fw):', ''), '^[ \t]+|[ \t]+$', '', 'g'),
                   'is_forward': starts_with(lower(v_subject), 'fw:'),
                   'is_reply': starts_with(lower(v_subject), 're:')} END,
               content_type := nullif(regexp_replace(split_part(v_ctype, ';', 1), '^[ \t]+|[ \t]+$', '', 'g'), ''),
               charset := CASE WHEN regexp_matches(v_ctype, '(?i)charset=') THEN
                   nullif(regexp_replace(regexp_replace(regexp_replace(
                       regexp_extract(v_ctype, '(?i)charset=([^;]*)', 1), '^[ \t]+|[ \t]+$', '', 'g'),
                       '^"|"$', '', 'g'), '^[ \t]+|[ \t]+$', '', 'g'), '') END,
               attachment := nullif(v_file, '')) AS header,
           struct_pack(
               text := text,
               sent_at := CASE
                   WHEN lg.y <> '' AND TRY_CAST(lg.h AS INTEGER) BETWEEN 1 AND 12 THEN
                       try(make_timestamp(TRY_CAST(lg.y AS BIGINT),
                                          list_position(['january', 'february', 'march', 'april', 'may', 'june',
                                                         'july', 'august', 'september', 'october', 'november',
                                                         'december'], lower(lg.mon)),
                                          TRY_CAST(lg.d AS BIGINT),
                                          TRY_CAST(lg.h AS BIGINT) % 12 + CASE WHEN lower(lg.ap) = 'pm' THEN 12 ELSE 0 END,
                                          TRY_CAST(lg.mi AS BIGINT), 0))
                   WHEN sg.y <> '' AND TRY_CAST(sg.h AS INTEGER) BETWEEN 1 AND 12 THEN
                       try(make_timestamp(TRY_CAST(sg.y AS BIGINT), TRY_CAST(sg.mo AS BIGINT), TRY_CAST(sg.d AS BIGINT),
                                          TRY_CAST(sg.h AS BIGINT) % 12 + CASE WHEN lower(sg.ap) = 'pm' THEN 12 ELSE 0 END,
                                          TRY_CAST(sg.mi AS BIGINT), 0))
               END) AS body
    FROM qg
    WHERE nullif(v_id, '') IS NOT NULL AND ts IS NOT NULL AND from_s IS NOT NULL
)
