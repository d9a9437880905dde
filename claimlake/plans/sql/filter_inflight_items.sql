SELECT "CHAVE_NOTA", "processStatus", "dateCreated", "lastUpdated", "NOME_CONTRATADO_EXECUTANTE", "CD_SERVICO", "CNPJ_CONTRATADO_EXECUTANTE", "DT_ATENDIMENTO", "TIPO_ATENDIMENTO", "NR_SEQ_ITEM" FROM silver_item WHERE processStatus = 'Processing' AND CHAVE_NOTA IN (SELECT CHAVE_NOTA FROM silver_header WHERE processStatus = 'Processing')
