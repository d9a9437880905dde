SELECT "DT_CARGA", "DT_ALTERACAO", "ID_TRANSACAO", "DT_TRANSACAO", "ID_STATUS_TRANSACAO", "STATUS", "CD_UNIMED_ORIGEM", "UNIMED_ORIGEM", "CD_UNIMED_DESTINO", "UNIMED_DESTINO", "CD_UNIMED_BENEFICIARIO", "ID_BENEFICIARIO", "COD_BENEFICIARIO", "FG_RECEM_NATO", "TIPO_PACIENTE", "NOME_CONTRATADO_EXECUTANTE", "CNES_CONTRATADO_EXECUTANTE", "CNPJ_CONTRATADO_EXECUTANTE", "TIPO_PRESTADOR", "FG_RECURSO_PROPRIO", "NOME_PROFISSIONAL_EXECUTANTE", "SG_CONSELHO_PROFISSIONAL_EXECUTANTE", "NR_CONSELHO_PROFISSIONAL_EXECUTANTE", "SG_UF_PROFISSIONAL_EXECUTANTE", "CD_CBO_PROFISSIONAL_EXECUTANTE", "TIPO_CONSULTA", "TIPO_ACIDENTE", "NOME_PROFISSIONAL_SOLICITANTE", "SG_CONSELHO_PROFISSIONAL_SOLICITANTE", "NR_CONSELHO_PROFISSIONAL_SOLICITANTE", "SG_UF_PROFISSIONAL_SOLICITANTE", "CD_CBO_PROFISSIONAL_SOLICITANTE", "CD_TECNICA_UTILIZADA", "TIPO_PARTICIPACAO", "TIPO_ATENDIMENTO", "CD_CARATER_ATENDIMENTO", "TIPO_ENCERRAMENTO", "DT_EXECUCAO", "DT_ATENDIMENTO", "NR_SEQ_ITEM", "CD_ITEM_UNICO", "TIPO_TABELA", "CD_SERVICO", "TP_GUIA", "TIPO_INTERNACAO", "TIPO_REGIME_INTERNACAO", "CD_CID", "NR_GUIATISSPRESTADOR", "CHAVE_NOTA" FROM claim_lines WHERE CAST(DT_ALTERACAO AS TIMESTAMP) >= (SELECT coalesce(max(CAST(queryEndDate AS TIMESTAMP)), TIMESTAMP '1995-01-01 00:00:00') FROM ingest_log WHERE mode = 'backfill' AND outcome IN ('ok', 'empty')) AND CAST(DT_ALTERACAO AS TIMESTAMP) < least((SELECT coalesce(max(CAST(queryEndDate AS TIMESTAMP)), TIMESTAMP '1995-01-01 00:00:00') FROM ingest_log WHERE mode = 'backfill' AND outcome IN ('ok', 'empty')) + INTERVAL 8 HOUR, TIMESTAMP '2024-02-01 12:00:00')
