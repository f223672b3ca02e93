-- The hundred newest events of the last 7 days before the latest event.
WITH ev AS (SELECT DISTINCT ON (packet_id) * FROM dns_events),
top AS (SELECT * FROM ev WHERE ts >= (SELECT max(ts) FROM ev) - INTERVAL 7 DAY
        ORDER BY ts DESC, packet_id DESC LIMIT 100)
SELECT packet_id, timezone('UTC', ts) AS ts, src_ip, dst_ip, protocol, is_query, is_response, domain,
       record_type, record_type_code, dns_id, opcode, rcode, queries, answers
FROM top ORDER BY top.ts DESC, packet_id DESC
