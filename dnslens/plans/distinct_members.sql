-- Distinct clients and domains as rows.
SELECT DISTINCT 'client' AS dimension, src_ip AS key FROM dns_events
UNION
SELECT DISTINCT 'domain', domain FROM dns_events
