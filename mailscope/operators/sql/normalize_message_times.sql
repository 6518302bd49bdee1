-- include: file_views
SELECT path, v_date AS date_text, ts AS "timestamp" FROM tm
