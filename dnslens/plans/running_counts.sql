-- Final counters after the whole stream: events and latest time per dimension and key.
WITH ev AS (SELECT DISTINCT ON (packet_id) * FROM dns_events),
d AS (SELECT 'client' AS dimension, src_ip AS key, ts FROM ev
      UNION ALL SELECT 'domain', domain, ts FROM ev
      UNION ALL SELECT 'type', record_type, ts FROM ev
      UNION ALL SELECT 'protocol', protocol, ts FROM ev)
SELECT dimension, key, CAST(count(*) AS BIGINT) AS count, timezone('UTC', max(ts)) AS last_seen
FROM d GROUP BY dimension, key
