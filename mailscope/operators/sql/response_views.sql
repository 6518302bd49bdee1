-- include: store_views
-- One message per Message-ID (earliest timestamp, then smallest path), with
-- its distinct recipients other than the sender and its subject words.
, dd AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts ASC NULLS LAST, path) AS rn
        FROM msg WHERE id IS NOT NULL
    ) WHERE rn = 1
),
w AS (
    SELECT id, sender, ts,
           list_filter(list_distinct(list_concat(list_transform(to_list, lambda x: x.id),
                                                 list_transform(cc_list, lambda x: x.id),
                                                 list_transform(bcc_list, lambda x: x.id))),
                       lambda y: y <> sender) AS rcpts,
           list_distinct(regexp_extract_all(
               regexp_replace(lower(coalesce(subject_text, '')), '^((re|fwd?):\s*)+', ''),
               '[\p{L}\p{Nd}]+')) AS words
    FROM dd
    WHERE sender IS NOT NULL AND ts IS NOT NULL
),
cand AS (
    SELECT o.id AS original_id, r.id AS response_id, o.sender, r.sender AS responder,
           o.ts AS o_ts, r.ts AS r_ts
    FROM (SELECT *, unnest(rcpts) AS x FROM w) o
    JOIN w r ON r.sender = o.x
    WHERE list_contains(r.rcpts, o.sender)
      AND o.sender <> r.sender
      AND r.ts > o.ts
      AND len(o.words) > 0
      AND list_has_all(r.words, o.words)
),
matched AS (
    SELECT original_id, response_id, sender, responder,
           CAST(epoch_ms(r_ts) - epoch_ms(o_ts) AS BIGINT) AS response_time_in_millis
    FROM (
        SELECT *, row_number() OVER (PARTITION BY original_id ORDER BY r_ts, response_id) AS k
        FROM cand
    ) WHERE k = 1
)
