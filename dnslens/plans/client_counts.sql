-- Events per client, each packet_id once.
WITH ev AS (SELECT DISTINCT ON (packet_id) * FROM dns_events)
SELECT src_ip AS ip, CAST(count(*) AS BIGINT) AS count FROM ev GROUP BY src_ip
