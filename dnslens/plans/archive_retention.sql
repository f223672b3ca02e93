-- Flat archive rows kept by a 90-day retention at the report instant, repeated rows included.
SELECT timezone('UTC', timestamp) AS timestamp, src_ip, dst_ip, protocol, is_query, is_response, domain, record_type,
       record_type_code, dns_id, opcode, rcode, queries, answers,
       CAST(year(timezone('UTC', timestamp)) * 100 + month(timezone('UTC', timestamp)) AS INTEGER) AS month
FROM dns_archive
WHERE timestamp >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 90 DAY
