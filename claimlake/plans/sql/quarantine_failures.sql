WITH c AS (SELECT DISTINCT CHAVE_NOTA FROM silver_header WHERE processStatus = 'Pending' AND CHAVE_NOTA IS NOT NULL),
i AS (SELECT * FROM silver_item WHERE processStatus = 'Pending')
SELECT c.CHAVE_NOTA, coalesce(bool_or(i.CHAVE_NOTA IS NOT NULL AND (DT_ATENDIMENTO IS NULL OR NOT (regexp_matches(DT_ATENDIMENTO, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$') AND try_strptime(DT_ATENDIMENTO, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NOT NULL))), false) AS failed, CASE WHEN bool_or(i.DT_ATENDIMENTO IS NULL AND i.CHAVE_NOTA IS NOT NULL) THEN 'missing service time' WHEN bool_or(i.CHAVE_NOTA IS NOT NULL AND (DT_ATENDIMENTO IS NULL OR NOT (regexp_matches(DT_ATENDIMENTO, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$') AND try_strptime(DT_ATENDIMENTO, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NOT NULL))) THEN 'unreadable service time' END AS error FROM c LEFT JOIN i ON i.CHAVE_NOTA = c.CHAVE_NOTA GROUP BY c.CHAVE_NOTA
