SELECT CHAVE_NOTA, list(struct_pack(NR_SEQ_ITEM := NR_SEQ_ITEM, CD_SERVICO := CD_SERVICO, DT_ATENDIMENTO := DT_ATENDIMENTO, CNPJ_CONTRATADO_EXECUTANTE := CNPJ_CONTRATADO_EXECUTANTE, TIPO_ATENDIMENTO := TIPO_ATENDIMENTO) ORDER BY NR_SEQ_ITEM ASC NULLS LAST, CD_SERVICO NULLS LAST, DT_ATENDIMENTO NULLS LAST, CNPJ_CONTRATADO_EXECUTANTE NULLS LAST, TIPO_ATENDIMENTO NULLS LAST) AS items, CAST(count(*) AS INTEGER) AS item_count FROM (SELECT DISTINCT "CHAVE_NOTA", "processStatus", "dateCreated", "lastUpdated", "NOME_CONTRATADO_EXECUTANTE", "CD_SERVICO", "CNPJ_CONTRATADO_EXECUTANTE", "DT_ATENDIMENTO", "TIPO_ATENDIMENTO", "NR_SEQ_ITEM" FROM silver_item WHERE CHAVE_NOTA IS NOT NULL) GROUP BY CHAVE_NOTA
