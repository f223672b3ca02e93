WITH ev AS (SELECT DISTINCT packet_id, timezone('UTC', ts) AS ts, answers FROM dns_events),
records AS (SELECT packet_id, ts, unnest(answers) AS a FROM ev),
seen AS (
    SELECT DISTINCT packet_id, ts, a.domain AS domain, a.type AS record_type, coalesce(a.data, '') AS data
    FROM records WHERE a.domain IS NOT NULL AND a.type IS NOT NULL)
SELECT domain, record_type, data, count(*) AS events, min(ts) AS first_seen, max(ts) AS last_seen
FROM seen
GROUP BY domain, record_type, data
