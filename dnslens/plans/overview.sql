-- Headline row.
WITH ev AS (SELECT DISTINCT ON (packet_id) * FROM dns_events)
SELECT CAST(count(DISTINCT src_ip) AS BIGINT) AS unique_clients,
       CAST(count(DISTINCT domain) AS BIGINT) AS unique_domains,
       CAST(count(*) AS BIGINT) AS total_queries,
       coalesce(100.0 * count(*) FILTER (WHERE protocol = 'TCP') / nullif(count(*), 0), 0.0) AS tcp_pct
FROM ev
