-- Stored rows of the last 24 hours per domain, from the flat archive.
SELECT domain AS domain, CAST(count(*) AS BIGINT) AS count FROM dns_archive
WHERE timestamp BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 24 HOUR AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
GROUP BY domain ORDER BY count DESC, domain LIMIT 10
