-- include: store_views
, p AS (
    SELECT sender, receiver, count(DISTINCT id) AS n
    FROM dlv
    WHERE sender IS NOT NULL AND receiver IS NOT NULL AND sender <> receiver
    GROUP BY 1, 2
)
SELECT a.sender AS person_a, a.receiver AS person_b, a.n AS a_to_b, b.n AS b_to_a
FROM p a JOIN p b ON a.sender = b.receiver AND a.receiver = b.sender
WHERE a.sender < a.receiver AND a.n >= 1 AND b.n >= 1
