-- Live counters at the report instant: lifetime counts reset after 30 idle days.
WITH ev AS (SELECT DISTINCT ON (packet_id) * FROM dns_events WHERE ts <= TIMESTAMPTZ '2026-01-01 00:00:00+00'),
d AS (SELECT 'client' AS dimension, src_ip AS key, ts FROM ev
      UNION ALL SELECT 'domain', domain, ts FROM ev
      UNION ALL SELECT 'type', record_type, ts FROM ev
      UNION ALL SELECT 'protocol', protocol, ts FROM ev),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                       OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > CAST(2592000000000 AS BIGINT) THEN 1 ELSE 0 END AS new_life
      FROM d WINDOW w AS (PARTITION BY dimension, key ORDER BY ts)),
l AS (SELECT *, sum(new_life) OVER (PARTITION BY dimension, key ORDER BY ts, new_life DESC
                                    ROWS UNBOUNDED PRECEDING) AS life FROM g),
m AS (SELECT dimension, key, max(life) AS cur FROM l GROUP BY dimension, key)
SELECT l.dimension, l.key, CAST(count(*) AS BIGINT) AS count, timezone('UTC', max(l.ts)) AS last_seen
FROM l JOIN m ON l.dimension = m.dimension AND l.key = m.key AND l.life = m.cur
GROUP BY l.dimension, l.key
HAVING max(l.ts) >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY
