-- Headline row from live counters and the current membership sets.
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
m AS (SELECT dimension, key, max(life) AS cur FROM l GROUP BY dimension, key),
live AS (SELECT l.dimension, l.key, count(*) AS count FROM l
         JOIN m ON l.dimension = m.dimension AND l.key = m.key AND l.life = m.cur
         GROUP BY l.dimension, l.key
         HAVING max(l.ts) >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY)
, e AS (SELECT ts, src_ip, domain FROM dns_events WHERE ts <= TIMESTAMPTZ '2026-01-01 00:00:00+00'),
gaps AS (SELECT ts, lag(ts) OVER (ORDER BY ts) AS prev FROM e),
gen AS (SELECT max(ts) FILTER (WHERE prev IS NULL OR epoch_us(ts) - epoch_us(prev) > CAST(2592000000000 AS BIGINT)) AS start,
               max(ts) AS latest FROM gaps),
u AS (SELECT count(DISTINCT src_ip) AS uc, count(DISTINCT domain) AS ud FROM e, gen
      WHERE e.ts >= gen.start AND gen.latest >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY),
p AS (SELECT coalesce(sum(count), 0) AS total, coalesce(sum(count) FILTER (WHERE key = 'TCP'), 0) AS tcp
      FROM live WHERE dimension = 'protocol')
SELECT CAST(u.uc AS BIGINT) AS unique_clients, CAST(u.ud AS BIGINT) AS unique_domains,
       CAST(p.total AS BIGINT) AS total_queries, coalesce(100.0 * p.tcp / nullif(p.total, 0), 0.0) AS tcp_pct
FROM u, p
