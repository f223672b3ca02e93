-- Every domain numbered, busiest first.
WITH ev AS (SELECT DISTINCT ON (packet_id) * FROM dns_events),
c AS (SELECT domain, count(*) AS count FROM ev GROUP BY domain)
SELECT CAST(row_number() OVER (ORDER BY count DESC, domain) AS BIGINT) AS rank, domain, CAST(count AS BIGINT) AS count FROM c
