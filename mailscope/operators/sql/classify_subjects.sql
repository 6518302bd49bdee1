-- include: file_views
SELECT path,
       CASE WHEN v_subject IS NOT NULL THEN {
           'text': regexp_replace(regexp_replace(regexp_replace(v_subject, '^[ \t]+|[ \t]+$', '', 'g'),
                                                 '(?i)^(re|fw):', ''),
                                  '^[ \t]+|[ \t]+$', '', 'g'),
           'is_forward': starts_with(lower(regexp_replace(v_subject, '^[ \t]+|[ \t]+$', '', 'g')), 'fw:'),
           'is_reply': starts_with(lower(regexp_replace(v_subject, '^[ \t]+|[ \t]+$', '', 'g')), 're:')
       } END AS subject
FROM val
