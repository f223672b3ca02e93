-- The event log holds each distinct event once, with its UTC day.
SELECT DISTINCT ON (packet_id) packet_id, timezone('UTC', ts) AS ts, src_ip, dst_ip, protocol, is_query, is_response, domain, record_type, record_type_code, dns_id, opcode, rcode, queries, answers, CAST(timezone('UTC', ts) AS DATE) AS day
FROM dns_events
