-- Capture statistics.
WITH a AS (SELECT *, coalesce(decode_error IS NULL AND ip_version = 4 AND transport IN ('TCP', 'UDP') AND has_dns
                      AND dst_port = 53 AND ((qr = 0 AND len(questions) >= 1)
                      OR (qr = 1 AND len(answer_rrs) >= 1 AND ancount >= 1)), FALSE) AS ok
           FROM dns_packets)
SELECT CAST(count(*) AS BIGINT) AS total_packets,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS dns_packets,
       CAST(count(*) FILTER (WHERE ok AND transport = 'TCP') AS BIGINT) AS tcp_count,
       CAST(count(*) FILTER (WHERE ok AND transport <> 'TCP') AS BIGINT) AS udp_count,
       CAST(count(*) FILTER (WHERE decode_error IS NOT NULL) AS BIGINT) AS errors
FROM a
