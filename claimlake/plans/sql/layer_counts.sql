SELECT 'extract' AS layer, count(*) AS row_count FROM claim_lines WHERE CASE WHEN regexp_full_match(DT_CARGA, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(DT_CARGA, '%Y-%m-%d %H:%M:%S') END >= (SELECT coalesce(max(CAST(queryEndDate AS TIMESTAMP)), TIMESTAMP '1995-01-01 00:00:00') FROM ingest_log WHERE mode = 'incremental' AND outcome IN ('ok', 'empty')) AND CASE WHEN regexp_full_match(DT_CARGA, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(DT_CARGA, '%Y-%m-%d %H:%M:%S') END < TIMESTAMP '2024-02-01 12:00:00' UNION ALL SELECT 'bronze', count(*) FROM bronze_lines UNION ALL SELECT 'claims', count(DISTINCT CHAVE_NOTA) FROM bronze_lines UNION ALL SELECT 'pending', count(*) FROM silver_header WHERE processStatus = 'Pending'
