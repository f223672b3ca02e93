-- Ten-second event rate series with cumulative totals, idle intervals included.
WITH ev AS (SELECT DISTINCT ON (packet_id) * FROM dns_events),
per AS (SELECT CAST(floor(epoch_us(ts) / 10000000) AS BIGINT) AS idx, count(*) AS events,
               count(*) FILTER (WHERE protocol = 'TCP') AS tcp FROM ev GROUP BY 1),
grid AS (SELECT unnest(generate_series(min(idx), max(idx))) AS idx FROM per),
full_grid AS (SELECT grid.idx, coalesce(per.events, 0) AS events, coalesce(per.tcp, 0) AS tcp
              FROM grid LEFT JOIN per ON grid.idx = per.idx)
SELECT make_timestamp(idx * 10000000) AS window_start, make_timestamp((idx + 1) * 10000000) AS window_end,
       CAST(events AS BIGINT) AS events, events / 10.0 AS rate,
       CAST(sum(events) OVER (ORDER BY idx) AS BIGINT) AS total,
       CAST(sum(tcp) OVER (ORDER BY idx) AS BIGINT) AS tcp_total,
       CAST(sum(events - tcp) OVER (ORDER BY idx) AS BIGINT) AS udp_total
FROM full_grid
