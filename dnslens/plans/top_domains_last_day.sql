-- Ten busiest domains of the 24 hours before the report instant.
WITH ev AS (SELECT DISTINCT ON (packet_id) * FROM dns_events
            WHERE ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 24 HOUR
                         AND TIMESTAMPTZ '2026-01-01 00:00:00+00')
SELECT domain, CAST(count(*) AS BIGINT) AS count FROM ev GROUP BY domain
ORDER BY count DESC, domain LIMIT 10
