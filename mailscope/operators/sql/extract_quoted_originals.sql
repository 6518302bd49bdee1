-- include: file_views
, q AS (
    SELECT path,
           regexp_extract(body_raw,
               '-----Original Message-----[^\n]*((?:\n[ \t\v\f\r]*[^ \t\n\v\f\r][^\n]*)*)', 1) AS blk
    FROM val
    WHERE contains(body_raw, '-----Original Message-----')
),
f AS (
    SELECT path,
           CASE WHEN regexp_matches(blk, '(?im)^from:[ \t]*([^\n]*)$')
                THEN regexp_replace(regexp_extract(blk, '(?im)^from:[ \t]*([^\n]*)$', 1), '^[ \t]+|[ \t]+$', '', 'g') END AS quoted_from,
           CASE WHEN regexp_matches(blk, '(?im)^sent:[ \t]*([^\n]*)$')
                THEN regexp_replace(regexp_extract(blk, '(?im)^sent:[ \t]*([^\n]*)$', 1), '^[ \t]+|[ \t]+$', '', 'g') END AS sent,
           CASE WHEN regexp_matches(blk, '(?im)^to:[ \t]*([^\n]*)$')
                THEN regexp_replace(regexp_extract(blk, '(?im)^to:[ \t]*([^\n]*)$', 1), '^[ \t]+|[ \t]+$', '', 'g') END AS quoted_to,
           CASE WHEN regexp_matches(blk, '(?im)^subject:[ \t]*([^\n]*)$')
                THEN regexp_replace(regexp_extract(blk, '(?im)^subject:[ \t]*([^\n]*)$', 1), '^[ \t]+|[ \t]+$', '', 'g') END AS quoted_subject
    FROM q
),
g AS (
    SELECT *,
           regexp_extract(trim(sent), '^[A-Za-z]+,[ \t]*([A-Za-z]+)[ \t]+(\d{1,2}),[ \t]*(\d{4})[ \t]+(\d{1,2}):(\d{2})[ \t]*([AaPp][Mm])$',
                          ['mon', 'd', 'y', 'h', 'mi', 'ap']) AS lg,
           regexp_extract(trim(sent), '^[A-Za-z]{3}[ \t]+(\d{1,2})/(\d{1,2})/(\d{4})[ \t]+(\d{1,2}):(\d{2})[ \t]*([AaPp][Mm])$',
                          ['mo', 'd', 'y', 'h', 'mi', 'ap']) AS sg
    FROM f
)
SELECT path,
       CASE
           WHEN lg.y <> '' AND TRY_CAST(lg.h AS INTEGER) BETWEEN 1 AND 12 THEN
               try(make_timestamp(TRY_CAST(lg.y AS BIGINT),
                                  list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july',
                                                 'august', 'september', 'october', 'november', 'december'],
                                                lower(lg.mon)),
                                  TRY_CAST(lg.d AS BIGINT),
                                  TRY_CAST(lg.h AS BIGINT) % 12 + CASE WHEN lower(lg.ap) = 'pm' THEN 12 ELSE 0 END,
                                  TRY_CAST(lg.mi AS BIGINT), 0))
           WHEN sg.y <> '' AND TRY_CAST(sg.h AS INTEGER) BETWEEN 1 AND 12 THEN
               try(make_timestamp(TRY_CAST(sg.y AS BIGINT), TRY_CAST(sg.mo AS BIGINT), TRY_CAST(sg.d AS BIGINT),
                                  TRY_CAST(sg.h AS BIGINT) % 12 + CASE WHEN lower(sg.ap) = 'pm' THEN 12 ELSE 0 END,
                                  TRY_CAST(sg.mi AS BIGINT), 0))
       END AS sent_at,
       quoted_from, quoted_to, quoted_subject
FROM g
