-- Every client numbered, busiest first.
WITH ev AS (SELECT DISTINCT ON (packet_id) * FROM dns_events),
c AS (SELECT src_ip AS ip, count(*) AS count FROM ev GROUP BY src_ip)
SELECT CAST(row_number() OVER (ORDER BY count DESC, ip) AS BIGINT) AS rank, ip, CAST(count AS BIGINT) AS count FROM c
