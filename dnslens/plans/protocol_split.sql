-- TCP and UDP rows with shares.
WITH ev AS (SELECT DISTINCT ON (packet_id) * FROM dns_events),
t AS (SELECT count(*) FILTER (WHERE protocol = 'TCP') AS tcp, count(*) AS total FROM ev)
SELECT 'TCP' AS protocol, CAST(tcp AS BIGINT) AS count, 100.0 * tcp / total AS pct FROM t WHERE total > 0
UNION ALL
SELECT 'UDP', CAST(total - tcp AS BIGINT), 100.0 * (total - tcp) / total FROM t WHERE total > 0
