-- include: corpus_views
SELECT path, header, body FROM corpus
