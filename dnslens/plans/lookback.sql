-- Rows of the 24 hours before the report instant, repeated rows kept.
SELECT packet_id, timezone('UTC', ts) AS ts, src_ip, dst_ip, protocol, is_query, is_response, domain,
       record_type, record_type_code, dns_id, opcode, rcode, queries, answers
FROM dns_events
WHERE ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 24 HOUR AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
