SELECT "DT_CARGA", "DT_ALTERACAO", "ID_TRANSACAO", "DT_TRANSACAO", "ID_STATUS_TRANSACAO", "STATUS", "CD_UNIMED_ORIGEM", "UNIMED_ORIGEM", "CD_UNIMED_DESTINO", "UNIMED_DESTINO", "CD_UNIMED_BENEFICIARIO", "ID_BENEFICIARIO", "COD_BENEFICIARIO", "FG_RECEM_NATO", "TIPO_PACIENTE", "NOME_CONTRATADO_EXECUTANTE", "CNES_CONTRATADO_EXECUTANTE", "CNPJ_CONTRATADO_EXECUTANTE", "TIPO_PRESTADOR", "FG_RECURSO_PROPRIO", "NOME_PROFISSIONAL_EXECUTANTE", "SG_CONSELHO_PROFISSIONAL_EXECUTANTE", "NR_CONSELHO_PROFISSIONAL_EXECUTANTE", "SG_UF_PROFISSIONAL_EXECUTANTE", "CD_CBO_PROFISSIONAL_EXECUTANTE", "TIPO_CONSULTA", "TIPO_ACIDENTE", "NOME_PROFISSIONAL_SOLICITANTE", "SG_CONSELHO_PROFISSIONAL_SOLICITANTE", "NR_CONSELHO_PROFISSIONAL_SOLICITANTE", "SG_UF_PROFISSIONAL_SOLICITANTE", "CD_CBO_PROFISSIONAL_SOLICITANTE", "CD_TECNICA_UTILIZADA", "TIPO_PARTICIPACAO", "TIPO_ATENDIMENTO", "CD_CARATER_ATENDIMENTO", "TIPO_ENCERRAMENTO", "DT_EXECUCAO", "DT_ATENDIMENTO", "NR_SEQ_ITEM", "CD_ITEM_UNICO", "TIPO_TABELA", "CD_SERVICO", "TP_GUIA", "TIPO_INTERNACAO", "TIPO_REGIME_INTERNACAO", "CD_CID", "NR_GUIATISSPRESTADOR", "CHAVE_NOTA", row_number() OVER (ORDER BY (CASE WHEN regexp_full_match(DT_CARGA, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(DT_CARGA, '%Y-%m-%d %H:%M:%S') END) ASC NULLS FIRST, CHAVE_NOTA ASC NULLS FIRST, NR_SEQ_ITEM ASC NULLS FIRST, DT_ALTERACAO ASC NULLS FIRST, "DT_CARGA" ASC NULLS FIRST, "DT_ALTERACAO" ASC NULLS FIRST, "ID_TRANSACAO" ASC NULLS FIRST, "DT_TRANSACAO" ASC NULLS FIRST, "ID_STATUS_TRANSACAO" ASC NULLS FIRST, "STATUS" ASC NULLS FIRST, "CD_UNIMED_ORIGEM" ASC NULLS FIRST, "UNIMED_ORIGEM" ASC NULLS FIRST, "CD_UNIMED_DESTINO" ASC NULLS FIRST, "UNIMED_DESTINO" ASC NULLS FIRST, "CD_UNIMED_BENEFICIARIO" ASC NULLS FIRST, "ID_BENEFICIARIO" ASC NULLS FIRST, "COD_BENEFICIARIO" ASC NULLS FIRST, "FG_RECEM_NATO" ASC NULLS FIRST, "TIPO_PACIENTE" ASC NULLS FIRST, "NOME_CONTRATADO_EXECUTANTE" ASC NULLS FIRST, "CNES_CONTRATADO_EXECUTANTE" ASC NULLS FIRST, "CNPJ_CONTRATADO_EXECUTANTE" ASC NULLS FIRST, "TIPO_PRESTADOR" ASC NULLS FIRST, "FG_RECURSO_PROPRIO" ASC NULLS FIRST, "NOME_PROFISSIONAL_EXECUTANTE" ASC NULLS FIRST, "SG_CONSELHO_PROFISSIONAL_EXECUTANTE" ASC NULLS FIRST, "NR_CONSELHO_PROFISSIONAL_EXECUTANTE" ASC NULLS FIRST, "SG_UF_PROFISSIONAL_EXECUTANTE" ASC NULLS FIRST, "CD_CBO_PROFISSIONAL_EXECUTANTE" ASC NULLS FIRST, "TIPO_CONSULTA" ASC NULLS FIRST, "TIPO_ACIDENTE" ASC NULLS FIRST, "NOME_PROFISSIONAL_SOLICITANTE" ASC NULLS FIRST, "SG_CONSELHO_PROFISSIONAL_SOLICITANTE" ASC NULLS FIRST, "NR_CONSELHO_PROFISSIONAL_SOLICITANTE" ASC NULLS FIRST, "SG_UF_PROFISSIONAL_SOLICITANTE" ASC NULLS FIRST, "CD_CBO_PROFISSIONAL_SOLICITANTE" ASC NULLS FIRST, "CD_TECNICA_UTILIZADA" ASC NULLS FIRST, "TIPO_PARTICIPACAO" ASC NULLS FIRST, "TIPO_ATENDIMENTO" ASC NULLS FIRST, "CD_CARATER_ATENDIMENTO" ASC NULLS FIRST, "TIPO_ENCERRAMENTO" ASC NULLS FIRST, "DT_EXECUCAO" ASC NULLS FIRST, "DT_ATENDIMENTO" ASC NULLS FIRST, "NR_SEQ_ITEM" ASC NULLS FIRST, "CD_ITEM_UNICO" ASC NULLS FIRST, "TIPO_TABELA" ASC NULLS FIRST, "CD_SERVICO" ASC NULLS FIRST, "TP_GUIA" ASC NULLS FIRST, "TIPO_INTERNACAO" ASC NULLS FIRST, "TIPO_REGIME_INTERNACAO" ASC NULLS FIRST, "CD_CID" ASC NULLS FIRST, "NR_GUIATISSPRESTADOR" ASC NULLS FIRST, "CHAVE_NOTA" ASC NULLS FIRST) AS position FROM claim_lines WHERE CASE WHEN regexp_full_match(DT_CARGA, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(DT_CARGA, '%Y-%m-%d %H:%M:%S') END >= (SELECT coalesce(max(CAST(queryEndDate AS TIMESTAMP)), TIMESTAMP '1995-01-01 00:00:00') FROM ingest_log WHERE mode = 'incremental' AND outcome IN ('ok', 'empty')) AND CASE WHEN regexp_full_match(DT_CARGA, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(DT_CARGA, '%Y-%m-%d %H:%M:%S') END < TIMESTAMP '2024-02-01 12:00:00'
