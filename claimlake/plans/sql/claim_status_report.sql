SELECT 'header' AS table_name, processStatus, count(*) AS row_count, count(DISTINCT CHAVE_NOTA) AS claim_count FROM silver_header GROUP BY processStatus UNION ALL SELECT 'item', processStatus, count(*), count(DISTINCT CHAVE_NOTA) FROM silver_item GROUP BY processStatus
