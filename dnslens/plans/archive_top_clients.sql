-- Stored rows of the last 24 hours per ip, from the flat archive.
SELECT src_ip AS ip, CAST(count(*) AS BIGINT) AS count FROM dns_archive
WHERE timestamp BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 24 HOUR AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
GROUP BY src_ip ORDER BY count DESC, ip LIMIT 10
