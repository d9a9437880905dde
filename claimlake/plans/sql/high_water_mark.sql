SELECT m.mode, max(l.queryEndDate) AS mark FROM (VALUES ('incremental'), ('backfill')) AS m(mode) LEFT JOIN ingest_log l ON l.mode = m.mode AND l.outcome IN ('ok', 'empty') GROUP BY m.mode
