-- Record type mix of the 24 hours before the report instant.
WITH ev AS (SELECT DISTINCT ON (packet_id) * FROM dns_events
            WHERE ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 24 HOUR
                         AND TIMESTAMPTZ '2026-01-01 00:00:00+00'),
c AS (SELECT record_type, count(*) AS count FROM ev GROUP BY record_type)
SELECT record_type, CAST(count AS BIGINT) AS count, 100.0 * count / sum(count) OVER () AS pct FROM c
