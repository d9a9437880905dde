SELECT "CHAVE_NOTA", "NR_SEQ_ITEM", "NOME_CONTRATADO_EXECUTANTE", "CNPJ_CONTRATADO_EXECUTANTE", "CD_SERVICO", "DT_ATENDIMENTO", "TIPO_ATENDIMENTO" FROM bronze_lines
