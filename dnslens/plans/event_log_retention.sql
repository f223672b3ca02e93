-- Write-log rows kept by a 7-day retention at the report instant, whatever their document holds.
SELECT write_seq, entry_key, timezone('UTC', flushed_at) AS flushed_at, doc
FROM event_log
WHERE flushed_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 7 DAY
