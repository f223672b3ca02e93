-- Stored rows of the last 24 hours per record_type, from the flat archive.
SELECT record_type AS record_type, CAST(count(*) AS BIGINT) AS count FROM dns_archive
WHERE timestamp BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 24 HOUR AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
GROUP BY record_type ORDER BY count DESC, record_type 
