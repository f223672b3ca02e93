-- Packets by first failed admission rule.
WITH r AS (
  SELECT CASE WHEN decode_error IS NOT NULL THEN 'decode_error'
              WHEN ip_version IS DISTINCT FROM 4 THEN 'not_ipv4'
              WHEN transport IS NULL OR transport NOT IN ('TCP', 'UDP') THEN 'not_tcp_udp'
              WHEN has_dns IS NOT TRUE THEN 'no_dns'
              WHEN NOT coalesce((qr = 0 AND len(questions) >= 1) OR (qr = 1 AND len(answer_rrs) >= 1 AND ancount >= 1), FALSE)
                THEN 'no_record'
              WHEN dst_port IS DISTINCT FROM 53 THEN 'port_not_53'
              ELSE 'admitted' END AS reason
  FROM dns_packets),
names AS (SELECT unnest(['decode_error', 'not_ipv4', 'not_tcp_udp', 'no_dns', 'no_record', 'port_not_53', 'admitted']) AS reason)
SELECT names.reason, CAST(count(r.reason) AS BIGINT) AS packets
FROM names LEFT JOIN r ON r.reason = names.reason GROUP BY names.reason
