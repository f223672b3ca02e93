-- Events per protocol.
WITH ev AS (SELECT DISTINCT ON (packet_id) * FROM dns_events)
SELECT protocol, CAST(count(*) AS BIGINT) AS count FROM ev GROUP BY protocol
