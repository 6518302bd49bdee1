-- Messages and deliveries of the mail_store table, in DuckDB SQL.
-- msg: one row per stored message (instants parsed to UTC, null lists empty);
-- dlv: one row per message, recipient type and distinct address.
WITH msg AS (
    SELECT
        path,
        header.id AS id,
        CASE
            WHEN regexp_full_match(trim(header."timestamp"),
                    '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})(\[[^\]]*\])?')
                THEN timezone('UTC', try_cast(regexp_replace(trim(header."timestamp"), '\[[^\]]*\]$', '') AS TIMESTAMPTZ))
            WHEN regexp_full_match(trim(header."timestamp"), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?')
                THEN try_cast(trim(header."timestamp") AS TIMESTAMP)
        END AS ts,
        CASE
            WHEN regexp_full_match(trim(body.sent_at),
                    '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})(\[[^\]]*\])?')
                THEN timezone('UTC', try_cast(regexp_replace(trim(body.sent_at), '\[[^\]]*\]$', '') AS TIMESTAMPTZ))
            WHEN regexp_full_match(trim(body.sent_at), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?')
                THEN try_cast(trim(body.sent_at) AS TIMESTAMP)
        END AS sent_at,
        header."from".id AS sender,
        header."from".domain AS sender_domain,
        coalesce(header."to", []::STRUCT(id VARCHAR, domain VARCHAR)[]) AS to_list,
        coalesce(header.cc, []::STRUCT(id VARCHAR, domain VARCHAR)[]) AS cc_list,
        coalesce(header.bcc, []::STRUCT(id VARCHAR, domain VARCHAR)[]) AS bcc_list,
        header.subject.text AS subject_text,
        header.subject.is_reply AS subj_reply,
        header.subject.is_forward AS subj_forward,
        header.subject IS NULL AS no_subject,
        header.content_type AS content_type,
        header.charset AS charset,
        header.attachment AS attachment
    FROM mail_store
),
cls AS (
    SELECT
        *,
        len(to_list) = 1 AND len(cc_list) = 0 AND len(bcc_list) = 0 AS raw_direct,
        CAST(len(to_list) + len(cc_list) + len(bcc_list) AS INTEGER) AS slots,
        len(list_distinct(list_transform(to_list, lambda x: x.id))) = 1
            AND len(cc_list) = 0 AND len(bcc_list) = 0 AS distinct_direct
    FROM msg
),
rc AS (
    SELECT path, 'to' AS receiver_type, x.id AS receiver, x.domain AS domain, i
    FROM (SELECT path, unnest(to_list) AS x, unnest(range(1, len(to_list) + 1)) AS i FROM msg)
    UNION ALL
    SELECT path, 'cc', x.id, x.domain, i
    FROM (SELECT path, unnest(cc_list) AS x, unnest(range(1, len(cc_list) + 1)) AS i FROM msg)
    UNION ALL
    SELECT path, 'bcc', x.id, x.domain, i
    FROM (SELECT path, unnest(bcc_list) AS x, unnest(range(1, len(bcc_list) + 1)) AS i FROM msg)
),
rcd AS (
    SELECT path, receiver_type, receiver,
           coalesce((list(domain ORDER BY i DESC))[1], '') AS receiver_domain
    FROM rc
    WHERE receiver IS NOT NULL
    GROUP BY path, receiver_type, receiver
),
dlv AS (
    SELECT
        c.id, c.charset, c.content_type, c.ts AS tstamp, c.subject_text AS subject,
        c.sender, c.sender_domain, r.receiver, r.receiver_domain, r.receiver_type,
        c.distinct_direct AS is_direct,
        coalesce(c.subj_reply, false) AS is_reply,
        coalesce(c.subj_forward, false) AS is_forward,
        c.attachment IS NOT NULL AS has_attachment,
        c.sent_at AS origin_tstamp
    FROM cls c JOIN rcd r ON c.path = r.path
)
