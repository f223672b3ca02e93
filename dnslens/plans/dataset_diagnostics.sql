-- Data profile of the running store at the report instant.
WITH e AS (SELECT * FROM dns_events WHERE ts <= TIMESTAMPTZ '2026-01-01 00:00:00+00'),
gaps AS (SELECT ts, lag(ts) OVER (ORDER BY ts) AS prev FROM e),
gen AS (SELECT max(ts) FILTER (WHERE prev IS NULL OR epoch_us(ts) - epoch_us(prev) > CAST(2592000000000 AS BIGINT)) AS start,
               max(ts) AS latest FROM gaps),
live AS (SELECT count(DISTINCT src_ip) AS ck, count(DISTINCT domain) AS dk, count(DISTINCT record_type) AS tk,
                count(DISTINCT protocol) AS pk FROM e
         WHERE ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY),
rec AS (SELECT count(DISTINCT packet_id) AS re FROM e WHERE ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 7 DAY),
u AS (SELECT count(DISTINCT src_ip) AS uc, count(DISTINCT domain) AS ud FROM e, gen
      WHERE e.ts >= gen.start AND gen.latest >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY),
t AS (SELECT *, ck + dk + tk + pk + re + CAST(re > 0 AS INTEGER) + CAST(uc > 0 AS INTEGER) + CAST(ud > 0 AS INTEGER) AS total
      FROM live, rec, u)
SELECT CAST(ck AS BIGINT) AS client_keys, CAST(dk AS BIGINT) AS domain_keys, CAST(tk AS BIGINT) AS type_keys,
       CAST(pk AS BIGINT) AS protocol_keys, CAST(re AS BIGINT) AS recent_events, CAST(uc AS BIGINT) AS unique_clients,
       CAST(ud AS BIGINT) AS unique_domains, CAST(total AS BIGINT) AS total_keys, total > 0 AS has_data
FROM t
