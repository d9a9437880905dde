SELECT CHAVE_NOTA, count(*) AS item_rows, count(*) FILTER (WHERE processStatus = 'Pending') AS pending_rows FROM silver_item WHERE CHAVE_NOTA IS NOT NULL AND CHAVE_NOTA NOT IN (SELECT CHAVE_NOTA FROM silver_header WHERE CHAVE_NOTA IS NOT NULL) GROUP BY CHAVE_NOTA
