-- use: one usable message for each id, with its thread key and people.
-- include: store_views
, use AS (
    SELECT *,
           nullif(trim(regexp_replace(regexp_replace(lower(subject_text), '^((re|fwd?):\s*)+', ''),
                                      '\s+', ' ', 'g')), '') AS thread_key,
           list_distinct(list_concat([sender], list_transform(list_concat(to_list, cc_list), lambda x: x.id))) AS named,
           list_distinct(list_transform(bcc_list, lambda x: x.id)) AS blind,
           list_filter(list_concat(to_list, cc_list, bcc_list), lambda x: x.id IS NOT NULL) AS receivers
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts, path) AS copy
          FROM msg WHERE id IS NOT NULL AND sender IS NOT NULL AND ts IS NOT NULL)
    WHERE copy = 1
)
