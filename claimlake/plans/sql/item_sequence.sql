SELECT CHAVE_NOTA, NR_SEQ_ITEM, CD_SERVICO, CAST(row_number() OVER (PARTITION BY CHAVE_NOTA ORDER BY NR_SEQ_ITEM ASC NULLS LAST, processStatus NULLS LAST, dateCreated NULLS LAST, lastUpdated NULLS LAST, NOME_CONTRATADO_EXECUTANTE NULLS LAST, CD_SERVICO NULLS LAST, CNPJ_CONTRATADO_EXECUTANTE NULLS LAST, DT_ATENDIMENTO NULLS LAST, TIPO_ATENDIMENTO NULLS LAST) AS INTEGER) AS sequence FROM (SELECT DISTINCT "CHAVE_NOTA", "processStatus", "dateCreated", "lastUpdated", "NOME_CONTRATADO_EXECUTANTE", "CD_SERVICO", "CNPJ_CONTRATADO_EXECUTANTE", "DT_ATENDIMENTO", "TIPO_ATENDIMENTO", "NR_SEQ_ITEM" FROM silver_item WHERE CHAVE_NOTA IS NOT NULL)
