SELECT "CHAVE_NOTA", CASE WHEN processStatus = 'Pending' AND CHAVE_NOTA IN (SELECT CHAVE_NOTA FROM silver_header WHERE processStatus = 'Pending') THEN 'Processing' ELSE processStatus END AS processStatus, "dateCreated", CASE WHEN processStatus = 'Pending' AND CHAVE_NOTA IN (SELECT CHAVE_NOTA FROM silver_header WHERE processStatus = 'Pending') THEN '2024-02-01 12:00:00' ELSE lastUpdated END AS lastUpdated, "NOME_CONTRATADO_EXECUTANTE", "CD_SERVICO", "CNPJ_CONTRATADO_EXECUTANTE", "DT_ATENDIMENTO", "TIPO_ATENDIMENTO", "NR_SEQ_ITEM" FROM silver_item
