-- include: file_views
, labelled AS (
    SELECT DISTINCT tm.path, CAST(date_trunc('month', tm.ts) AS DATE) AS month, c.category
    FROM tm JOIN mail_categories c ON c.path = tm.path AND c.top_category = 2
), totals AS (
    SELECT month, count(DISTINCT path) AS files FROM labelled GROUP BY month
)
SELECT l.month, l.category, count(*) AS n_files, count(*) / any_value(t.files) AS share
FROM labelled l JOIN totals t ON l.month IS NOT DISTINCT FROM t.month
GROUP BY l.month, l.category
