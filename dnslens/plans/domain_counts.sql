-- Events per domain, case-sensitive, each packet_id once.
WITH ev AS (SELECT DISTINCT ON (packet_id) * FROM dns_events)
SELECT domain, CAST(count(*) AS BIGINT) AS count FROM ev GROUP BY domain
