-- The hundred newest stored rows.
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, src_ip, domain, record_type, protocol, is_query DESC) AS INTEGER) AS position,
       timezone('UTC', timestamp) AS timestamp, src_ip, domain, record_type, protocol, is_query = 1 AS is_query
FROM dns_archive
ORDER BY position LIMIT 100
