-- include: file_views
, names AS (
    SELECT string_agg(regexp_escape(name), '|') AS alt FROM parser_rules WHERE kind IN ('keyword', 'skip')
)
SELECT path,
       regexp_replace(body_raw, '^(?:(?:[ \t]*|(?i:(?:' || names.alt || ')):[^\n]*)(?:\n|$))*', '') AS text
FROM val, names
