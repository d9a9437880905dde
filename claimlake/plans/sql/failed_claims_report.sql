WITH f AS (SELECT CHAVE_NOTA, bool_or(SG_CONSELHO_PROFISSIONAL_SOLICITANTE IS NULL OR SG_CONSELHO_PROFISSIONAL_SOLICITANTE NOT IN (SELECT code FROM code_tables WHERE domain = 'SG_CONSELHO_PROFISSIONAL_EXECUTANTE')) AS council_bad FROM silver_header WHERE processStatus = 'Failed' AND CHAVE_NOTA IS NOT NULL GROUP BY CHAVE_NOTA),
i AS (SELECT CHAVE_NOTA, count(*) AS item_rows, bool_or(DT_ATENDIMENTO IS NULL) AS missing, bool_or((DT_ATENDIMENTO IS NULL OR NOT (regexp_matches(DT_ATENDIMENTO, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$') AND try_strptime(DT_ATENDIMENTO, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NOT NULL))) AS bad FROM silver_item GROUP BY CHAVE_NOTA)
SELECT f.CHAVE_NOTA, CASE WHEN i.missing THEN 'missing service time' WHEN i.bad THEN 'unreadable service time' WHEN f.council_bad THEN 'requester council' ELSE 'unknown' END AS cause, coalesce(i.item_rows, 0) AS item_rows FROM f LEFT JOIN i ON i.CHAVE_NOTA = f.CHAVE_NOTA
