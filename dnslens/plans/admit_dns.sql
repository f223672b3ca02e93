-- Packets that become DNS events.
SELECT * FROM dns_packets
WHERE decode_error IS NULL AND ip_version = 4 AND transport IN ('TCP', 'UDP') AND has_dns AND dst_port = 53
  AND ((qr = 0 AND len(questions) >= 1) OR (qr = 1 AND len(answer_rrs) >= 1 AND ancount >= 1))
