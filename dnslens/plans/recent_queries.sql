-- The hundred newest events.
WITH ev AS (SELECT DISTINCT ON (packet_id) * FROM dns_events)
SELECT packet_id, timezone('UTC', ts) AS ts, src_ip, dst_ip, protocol, is_query, is_response, domain,
       record_type, record_type_code, dns_id, opcode, rcode, queries, answers
FROM ev ORDER BY ev.ts DESC, packet_id DESC LIMIT 100
