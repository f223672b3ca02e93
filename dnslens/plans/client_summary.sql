-- Client ranking summary.
WITH ev AS (SELECT DISTINCT ON (packet_id) * FROM dns_events)
SELECT CAST(count(DISTINCT src_ip) AS BIGINT) AS clients, CAST(count(*) AS BIGINT) AS total_queries,
       coalesce(count(*) / nullif(count(DISTINCT src_ip), 0), 0.0) AS mean_per_client
FROM ev
