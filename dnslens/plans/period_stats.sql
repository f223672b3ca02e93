-- Summary of each dashboard period before the report instant.
WITH ev AS (SELECT DISTINCT ON (packet_id) * FROM dns_events),
p AS (SELECT unnest([1, 6, 24, 48]) AS hours)
SELECT CAST(p.hours AS INTEGER) AS hours,
       CAST(count(ev.packet_id) AS BIGINT) AS total_queries,
       CAST(count(DISTINCT ev.src_ip) AS BIGINT) AS unique_clients,
       CAST(count(DISTINCT ev.domain) AS BIGINT) AS unique_domains,
       CAST(count(ev.packet_id) FILTER (WHERE ev.protocol = 'TCP') AS BIGINT) AS tcp_count,
       CAST(count(ev.packet_id) FILTER (WHERE ev.protocol IS DISTINCT FROM 'TCP') AS BIGINT) AS udp_count,
       coalesce(100.0 * count(ev.packet_id) FILTER (WHERE ev.protocol = 'TCP') / nullif(count(ev.packet_id), 0), 0.0) AS tcp_pct
FROM p LEFT JOIN ev
  ON ev.ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - p.hours * INTERVAL 1 HOUR
 AND ev.ts <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
GROUP BY p.hours
