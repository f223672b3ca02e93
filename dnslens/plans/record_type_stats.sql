-- Events per record type, largest first.
WITH ev AS (SELECT DISTINCT ON (packet_id) * FROM dns_events)
SELECT record_type, CAST(count(*) AS BIGINT) AS count FROM ev GROUP BY record_type
ORDER BY count DESC, record_type
