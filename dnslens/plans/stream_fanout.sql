-- Each distinct event once per sink.
WITH ev AS (SELECT DISTINCT ON (packet_id) packet_id, timezone('UTC', ts) AS ts, domain FROM dns_events)
SELECT 'archive' AS sink, packet_id, ts, domain FROM ev
UNION ALL
SELECT 'event_log', packet_id, ts, domain FROM ev
