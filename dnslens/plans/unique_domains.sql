-- Exact number of distinct domains.
SELECT CAST(count(DISTINCT domain) AS BIGINT) AS unique_domains FROM dns_events
