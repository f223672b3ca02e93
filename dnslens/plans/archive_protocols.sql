-- Stored rows of the last 24 hours per protocol, from the flat archive.
SELECT protocol AS protocol, CAST(count(*) AS BIGINT) AS count FROM dns_archive
WHERE timestamp BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 24 HOUR AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
GROUP BY protocol ORDER BY count DESC, protocol 
