-- include: store_views
, addrs AS (
    SELECT sender AS address FROM msg WHERE sender IS NOT NULL
    UNION SELECT receiver FROM dlv
),
s AS (
    SELECT sender AS address, count(*) AS sent,
           count(*) FILTER (WHERE NOT raw_direct) AS broadcast_sent,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM cls WHERE sender IS NOT NULL GROUP BY 1
),
r AS (
    SELECT receiver AS address,
           count(DISTINCT coalesce(id, chr(0) || 'null')) AS received,
           count(*) FILTER (WHERE is_direct) AS direct_received,
           min(tstamp) AS first_ts, max(tstamp) AS last_ts
    FROM dlv GROUP BY 1
)
SELECT a.address,
       coalesce(s.sent, 0) AS sent,
       coalesce(r.received, 0) AS received,
       coalesce(r.direct_received, 0) AS direct_received,
       coalesce(s.broadcast_sent, 0) AS broadcast_sent,
       CAST(least(s.first_ts, r.first_ts) AS DATE) AS first_date,
       CAST(greatest(s.last_ts, r.last_ts) AS DATE) AS last_date
FROM addrs a LEFT JOIN s ON a.address = s.address LEFT JOIN r ON a.address = r.address
