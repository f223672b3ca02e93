WITH ev AS (SELECT DISTINCT packet_id, src_ip, domain, timezone('UTC', ts) AS ts FROM dns_events),
per_domain AS (SELECT src_ip, domain, count(*) AS n FROM ev GROUP BY ALL),
top AS (SELECT DISTINCT ON (src_ip) src_ip, domain, n FROM per_domain ORDER BY src_ip, n DESC, domain)
SELECT src_ip AS ip, min(ts) AS first_seen, max(ts) AS last_seen, count(DISTINCT CAST(ts AS DATE)) AS active_days,
       count(*) AS events, count(DISTINCT ev.domain) AS domains, any_value(top.domain) AS top_domain,
       any_value(top.n) AS top_domain_events
FROM ev JOIN top USING (src_ip)
GROUP BY src_ip
