-- include: file_views
SELECT path, raw, modified_at FROM cur
