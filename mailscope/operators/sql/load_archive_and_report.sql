-- include: corpus_views
, receipts AS (
    SELECT id, person.id AS receiver, min(ts) AS first_ts
    FROM (
        SELECT header.id AS id, header."timestamp" AS ts, unnest(header."to") AS person FROM corpus
        UNION ALL SELECT header.id, header."timestamp", unnest(header.cc) FROM corpus
        UNION ALL SELECT header.id, header."timestamp", unnest(header.bcc) FROM corpus
    )
    WHERE person.id IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(first_ts AS DATE) AS date, receiver, count(*) AS n FROM receipts GROUP BY 1, 2
