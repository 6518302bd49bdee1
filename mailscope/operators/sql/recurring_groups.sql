WITH named AS (
    SELECT path, header.id AS id, header."from".id AS sender, header."from".id AS person FROM mail_store
    UNION ALL SELECT path, header.id, header."from".id, unnest(header."to").id FROM mail_store
    UNION ALL SELECT path, header.id, header."from".id, unnest(header.cc).id FROM mail_store
    UNION ALL SELECT path, header.id, header."from".id, unnest(header.bcc).id FROM mail_store
), grouped AS (
    SELECT path, id, any_value(sender) AS sender, list(DISTINCT person ORDER BY person) AS members
    FROM named WHERE id IS NOT NULL AND person IS NOT NULL GROUP BY path, id
)
SELECT members, count(DISTINCT id) AS n_messages, count(DISTINCT sender) AS n_senders
FROM grouped WHERE len(members) >= 3 GROUP BY members HAVING count(DISTINCT id) >= 2
