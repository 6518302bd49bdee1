-- include: file_views
, skips AS (SELECT list(lower(name)) AS s FROM parser_rules WHERE kind = 'skip')
SELECT path,
       list_transform(list_filter(headers, lambda x: NOT list_contains(skips.s, x.name)),
                      lambda x: {'name': x.name, 'value': x.value}) AS headers,
       body_raw
FROM hdr, skips
