-- include: store_views
, days AS (
    SELECT CAST(ts AS DATE) AS date, CAST(sum(slots) AS BIGINT) AS receive_count
    FROM cls WHERE ts IS NOT NULL GROUP BY 1
), usual AS (
    SELECT d.date, d.receive_count, coalesce(sum(p.receive_count), 0) / 8.0::DOUBLE AS expected
    FROM days d LEFT JOIN days p
        ON p.date IN (d.date - 7, d.date - 14, d.date - 21, d.date - 28,
                      d.date - 35, d.date - 42, d.date - 49, d.date - 56)
    GROUP BY ALL
)
SELECT date, receive_count, expected, receive_count > 3 * expected AS is_spike FROM usual
