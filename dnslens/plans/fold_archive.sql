-- The archive holds each distinct event once, with its UTC month.
SELECT DISTINCT ON (packet_id) packet_id, timezone('UTC', ts) AS ts, src_ip, dst_ip, protocol, is_query, is_response, domain, record_type, record_type_code, dns_id, opcode, rcode, queries, answers,
       CAST(year(timezone('UTC', ts)) * 100 + month(timezone('UTC', ts)) AS INTEGER) AS month
FROM dns_events
