-- Distinct src_ip values of the last 24 hours, from the flat archive.
SELECT CAST(count(DISTINCT src_ip) AS BIGINT) AS unique_clients FROM dns_archive
WHERE timestamp BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 24 HOUR AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
