-- include: store_views
SELECT subject_text, count(*) AS n
FROM msg
WHERE coalesce(subj_reply, false)
GROUP BY 1
ORDER BY n DESC, subject_text ASC NULLS LAST
LIMIT 10
