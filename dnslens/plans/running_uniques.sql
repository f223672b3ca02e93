-- Distinct clients and domains after the last gap longer than 30 days.
WITH gaps AS (SELECT ts, lag(ts) OVER (ORDER BY ts) AS prev FROM dns_events),
gen AS (SELECT max(ts) FILTER (WHERE prev IS NULL
                               OR epoch_us(ts) - epoch_us(prev) > CAST(2592000000000 AS BIGINT)) AS start FROM gaps)
SELECT CAST(count(DISTINCT src_ip) AS BIGINT) AS unique_clients, CAST(count(DISTINCT domain) AS BIGINT) AS unique_domains
FROM dns_events, gen WHERE dns_events.ts >= gen.start
