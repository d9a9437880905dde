WITH w AS (SELECT 'incremental' AS mode, (SELECT coalesce(max(CAST(queryEndDate AS TIMESTAMP)), TIMESTAMP '1995-01-01 00:00:00') FROM ingest_log WHERE mode = 'incremental' AND outcome IN ('ok', 'empty')) AS lo, TIMESTAMP '2024-02-01 12:00:00' AS hi UNION ALL SELECT 'backfill', (SELECT coalesce(max(CAST(queryEndDate AS TIMESTAMP)), TIMESTAMP '1995-01-01 00:00:00') FROM ingest_log WHERE mode = 'backfill' AND outcome IN ('ok', 'empty')), greatest((SELECT coalesce(max(CAST(queryEndDate AS TIMESTAMP)), TIMESTAMP '1995-01-01 00:00:00') FROM ingest_log WHERE mode = 'backfill' AND outcome IN ('ok', 'empty')), least((SELECT coalesce(max(CAST(queryEndDate AS TIMESTAMP)), TIMESTAMP '1995-01-01 00:00:00') FROM ingest_log WHERE mode = 'backfill' AND outcome IN ('ok', 'empty')) + INTERVAL 8 HOUR, TIMESTAMP '2024-02-01 12:00:00')))
SELECT mode, CAST(lo AS TIMESTAMPTZ) AS lo, CAST(hi AS TIMESTAMPTZ) AS hi, strftime(lo, '%d-%b-%Y') AS lo_label, strftime(hi, '%d-%b-%Y') AS hi_label FROM w
