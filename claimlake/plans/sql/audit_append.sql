SELECT * FROM ingest_log UNION ALL SELECT CAST((SELECT coalesce(max(CAST(queryEndDate AS TIMESTAMP)), TIMESTAMP '1995-01-01 00:00:00') FROM ingest_log WHERE mode = 'incremental' AND outcome IN ('ok', 'empty')) AS TIMESTAMPTZ), CAST(TIMESTAMP '2024-02-01 12:00:00' AS TIMESTAMPTZ), (SELECT count(*) FROM claim_lines WHERE CASE WHEN regexp_full_match(DT_CARGA, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(DT_CARGA, '%Y-%m-%d %H:%M:%S') END >= (SELECT coalesce(max(CAST(queryEndDate AS TIMESTAMP)), TIMESTAMP '1995-01-01 00:00:00') FROM ingest_log WHERE mode = 'incremental' AND outcome IN ('ok', 'empty')) AND CASE WHEN regexp_full_match(DT_CARGA, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(DT_CARGA, '%Y-%m-%d %H:%M:%S') END < TIMESTAMP '2024-02-01 12:00:00'), NULL, 'incremental', CASE WHEN (SELECT count(*) FROM claim_lines WHERE CASE WHEN regexp_full_match(DT_CARGA, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(DT_CARGA, '%Y-%m-%d %H:%M:%S') END >= (SELECT coalesce(max(CAST(queryEndDate AS TIMESTAMP)), TIMESTAMP '1995-01-01 00:00:00') FROM ingest_log WHERE mode = 'incremental' AND outcome IN ('ok', 'empty')) AND CASE WHEN regexp_full_match(DT_CARGA, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(DT_CARGA, '%Y-%m-%d %H:%M:%S') END < TIMESTAMP '2024-02-01 12:00:00') > 0 THEN 'ok' ELSE 'empty' END
