-- Exact number of distinct clients.
SELECT CAST(count(DISTINCT src_ip) AS BIGINT) AS unique_clients FROM dns_events
