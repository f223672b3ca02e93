-- The fifty newest events as display text.
WITH ev AS (SELECT DISTINCT ON (packet_id) * FROM dns_events),
top AS (SELECT * FROM ev ORDER BY ts DESC, packet_id DESC LIMIT 50)
SELECT CAST(row_number() OVER (ORDER BY ts DESC, packet_id DESC) AS INTEGER) AS position,
       CASE WHEN epoch_us(ts) % 1000000 = 0 THEN strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S.%f') END AS timestamp,
       coalesce(src_ip, 'N/A') AS src_ip, coalesce(domain, 'N/A') AS domain,
       coalesce(record_type, 'N/A') AS record_type, coalesce(protocol, 'N/A') AS protocol,
       CASE WHEN is_query THEN 'Sí' ELSE 'No' END AS is_query
FROM top ORDER BY position
