-- Domain ranking summary.
WITH ev AS (SELECT DISTINCT ON (packet_id) * FROM dns_events)
SELECT CAST(count(DISTINCT domain) AS BIGINT) AS domains, CAST(count(*) AS BIGINT) AS total_queries,
       coalesce(count(*) / nullif(count(DISTINCT domain), 0), 0.0) AS mean_per_domain
FROM ev
