-- Current message files of mail_files, split into header fields and body, in
-- DuckDB SQL. cur: latest version per path; hdr: fields (first per name) and
-- the raw body; val: the raw values of the fields the jobs read.
WITH cur AS (
    SELECT DISTINCT ON (path) path, raw, timezone('UTC', modified_at) AS modified_at
    FROM mail_files
    WHERE suffix(path, 'txt')
    ORDER BY path, modified_at DESC, raw DESC
),
txt AS (
    SELECT path, modified_at, chr(10) || replace(raw, chr(13) || chr(10), chr(10)) AS t2 FROM cur
),
sec AS (
    SELECT path, modified_at, t2,
           regexp_matches(t2, '\n[ \t\v\f\r]*\n|\n[ \t\v\f\r]+$') AS has_end,
           regexp_extract(t2, '(?s)^(.*?)(\n[ \t\v\f\r]*\n|\n[ \t\v\f\r]+$)', ['head', 'sep']) AS m
    FROM txt
),
parts AS (
    SELECT path, modified_at,
           CASE WHEN has_end THEN substr(m.head, 2) ELSE substr(t2, 2) END AS head,
           CASE WHEN has_end
                THEN regexp_replace(substr(t2, length(m.head) + length(m.sep) + 1), '\n$', '')
           END AS body_raw
    FROM sec
),
lines AS (
    SELECT path, modified_at, body_raw,
           list_filter(
               list_transform(
                   string_split(regexp_replace(head, '\n([ \t])', '\1', 'g'), chr(10)),
                   lambda l: {
                       'name': CASE WHEN contains(l, ':')
                                     AND regexp_full_match(split_part(l, ':', 1), '[!-9;-~]+')
                                    THEN lower(split_part(l, ':', 1)) END,
                       'value': regexp_replace(substr(l, length(split_part(l, ':', 1)) + 2),
                                               '^[ \t]+|[ \t]+$', '', 'g')
                   }),
               lambda x: x.name IS NOT NULL) AS nf
    FROM parts
),
hdr AS (
    SELECT path, modified_at, body_raw,
           list_filter(nf, lambda x, i: NOT list_contains(list_transform(nf[1:i - 1], lambda y: y.name), x.name))
               AS headers
    FROM lines
),
val AS (
    SELECT path, modified_at, body_raw, headers,
           list_filter(headers, lambda x: x.name = 'message-id')[1].value AS v_id,
           list_filter(headers, lambda x: x.name = 'date')[1].value AS v_date,
           list_filter(headers, lambda x: x.name = 'from')[1].value AS v_from,
           list_filter(headers, lambda x: x.name = 'to')[1].value AS v_to,
           list_filter(headers, lambda x: x.name = 'cc')[1].value AS v_cc,
           list_filter(headers, lambda x: x.name = 'bcc')[1].value AS v_bcc,
           list_filter(headers, lambda x: x.name = 'subject')[1].value AS v_subject,
           list_filter(headers, lambda x: x.name = 'content-type')[1].value AS v_ctype,
           list_filter(headers, lambda x: x.name = 'x-filename')[1].value AS v_file
    FROM hdr
),
dt AS (
    SELECT *,
           regexp_extract(v_date,
               '^(?:[A-Za-z]+,?[ \t]+)?(\d{1,2})[ \t]+([A-Za-z]{3})[ \t]+(\d{4})[ \t]+(\d{1,2}):(\d{1,2})(?::(\d{1,2}))?[ \t]+([+-]\d{4}|GMT)(?:[ \t]*\([A-Za-z]*\))?$',
               ['d', 'mon', 'y', 'h', 'mi', 's', 'off']) AS g
    FROM val
),
tm AS (
    SELECT *,
           coalesce(
               CASE WHEN g.y <> '' THEN
                   try(make_timestamp(CAST(g.y AS BIGINT),
                                      list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul',
                                                     'aug', 'sep', 'oct', 'nov', 'dec'], lower(g.mon)),
                                      CAST(g.d AS BIGINT), CAST(g.h AS BIGINT), CAST(g.mi AS BIGINT),
                                      coalesce(CAST(nullif(g.s, '') AS DOUBLE), 0)))
                   - CASE WHEN g.off = 'GMT' THEN INTERVAL 0 MINUTE
                          ELSE to_minutes(CAST((CASE WHEN substr(g.off, 1, 1) = '-' THEN -1 ELSE 1 END)
                                               * (CAST(substr(g.off, 2, 2) AS BIGINT) * 60
                                                  + CAST(substr(g.off, 4, 2) AS BIGINT)) AS BIGINT))
                     END
               END,
               CASE
                   WHEN regexp_full_match(trim(v_date),
                           '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})(\[[^\]]*\])?')
                       THEN timezone('UTC', try_cast(regexp_replace(trim(v_date), '\[[^\]]*\]$', '') AS TIMESTAMPTZ))
                   WHEN regexp_full_match(trim(v_date), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?')
                       THEN try_cast(trim(v_date) AS TIMESTAMP)
               END) AS ts
    FROM dt
),
tok AS (
    SELECT *,
           list_transform(
               string_split(array_to_string(list_transform(string_split(coalesce(v_to, ''), '"'),
                   lambda p, i: CASE WHEN i % 2 = 0 THEN replace(p, ',', chr(1)) ELSE p END), '"'), ','),
               lambda t: replace(t, chr(1), ',')) AS to_tokens,
           list_transform(
               string_split(array_to_string(list_transform(string_split(coalesce(v_cc, ''), '"'),
                   lambda p, i: CASE WHEN i % 2 = 0 THEN replace(p, ',', chr(1)) ELSE p END), '"'), ','),
               lambda t: replace(t, chr(1), ',')) AS cc_tokens,
           list_transform(
               string_split(array_to_string(list_transform(string_split(coalesce(v_bcc, ''), '"'),
                   lambda p, i: CASE WHEN i % 2 = 0 THEN replace(p, ',', chr(1)) ELSE p END), '"'), ','),
               lambda t: replace(t, chr(1), ',')) AS bcc_tokens,
           nullif(regexp_extract(v_from, '[A-Za-z0-9._%+''-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}', 0), '') AS from_addr
    FROM tm
),
pp AS (
    SELECT *,
           CASE WHEN from_addr IS NOT NULL THEN {'id': from_addr, 'domain': split_part(from_addr, '@', 2)} END AS from_s,
           list_transform(list_filter(list_transform(to_tokens, lambda t: nullif(regexp_extract(t, '[A-Za-z0-9._%+''-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}', 0), '')), lambda a: a IS NOT NULL),
                          lambda a: {'id': a, 'domain': split_part(a, '@', 2)}) AS to_s,
           list_transform(list_filter(list_transform(cc_tokens, lambda t: nullif(regexp_extract(t, '[A-Za-z0-9._%+''-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}', 0), '')), lambda a: a IS NOT NULL),
                          lambda a: {'id': a, 'domain': split_part(a, '@', 2)}) AS cc_s,
           list_transform(list_filter(list_transform(bcc_tokens, lambda t: nullif(regexp_extract(t, '[A-Za-z0-9._%+''-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}', 0), '')), lambda a: a IS NOT NULL),
                          lambda a: {'id': a, 'domain': split_part(a, '@', 2)}) AS bcc_s,
           CAST(len(list_filter(list_concat(to_tokens, cc_tokens, bcc_tokens),
                    lambda t: NOT regexp_full_match(t, '\s*')
                              AND regexp_extract(t, '[A-Za-z0-9._%+''-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}', 0) = ''))
                AS INTEGER) AS dropped
    FROM tok
)
