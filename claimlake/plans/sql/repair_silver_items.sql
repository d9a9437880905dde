SELECT "CHAVE_NOTA", "processStatus", "dateCreated", "lastUpdated", "NOME_CONTRATADO_EXECUTANTE", "CD_SERVICO", "CNPJ_CONTRATADO_EXECUTANTE", "DT_ATENDIMENTO", "TIPO_ATENDIMENTO", "NR_SEQ_ITEM" FROM (SELECT *, row_number() OVER (PARTITION BY CHAVE_NOTA, NR_SEQ_ITEM ORDER BY try_strptime(lastUpdated, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) DESC NULLS LAST, "CHAVE_NOTA" DESC NULLS LAST, "processStatus" DESC NULLS LAST, "dateCreated" DESC NULLS LAST, "lastUpdated" DESC NULLS LAST, "NOME_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "CD_SERVICO" DESC NULLS LAST, "CNPJ_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "DT_ATENDIMENTO" DESC NULLS LAST, "TIPO_ATENDIMENTO" DESC NULLS LAST, "NR_SEQ_ITEM" DESC NULLS LAST) AS rn FROM silver_item WHERE CHAVE_NOTA IS NOT NULL AND NR_SEQ_ITEM IS NOT NULL) WHERE rn = 1 UNION ALL SELECT DISTINCT "CHAVE_NOTA", "processStatus", "dateCreated", "lastUpdated", "NOME_CONTRATADO_EXECUTANTE", "CD_SERVICO", "CNPJ_CONTRATADO_EXECUTANTE", "DT_ATENDIMENTO", "TIPO_ATENDIMENTO", "NR_SEQ_ITEM" FROM silver_item WHERE CHAVE_NOTA IS NULL OR NR_SEQ_ITEM IS NULL
