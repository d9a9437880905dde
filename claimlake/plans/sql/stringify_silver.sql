SELECT "DT_CARGA" AS "DT_CARGA", rtrim(rtrim(strftime(CAST("DT_ALTERACAO" AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS "DT_ALTERACAO", CAST("ID_TRANSACAO" AS VARCHAR) AS "ID_TRANSACAO", rtrim(rtrim(strftime(CAST("DT_TRANSACAO" AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS "DT_TRANSACAO", CAST("ID_STATUS_TRANSACAO" AS VARCHAR) AS "ID_STATUS_TRANSACAO", "STATUS" AS "STATUS", CAST("CD_UNIMED_ORIGEM" AS VARCHAR) AS "CD_UNIMED_ORIGEM", "UNIMED_ORIGEM" AS "UNIMED_ORIGEM", CAST("CD_UNIMED_DESTINO" AS VARCHAR) AS "CD_UNIMED_DESTINO", "UNIMED_DESTINO" AS "UNIMED_DESTINO", CAST("CD_UNIMED_BENEFICIARIO" AS VARCHAR) AS "CD_UNIMED_BENEFICIARIO", "ID_BENEFICIARIO" AS "ID_BENEFICIARIO", "COD_BENEFICIARIO" AS "COD_BENEFICIARIO", "FG_RECEM_NATO" AS "FG_RECEM_NATO", CAST("TIPO_PACIENTE" AS VARCHAR) AS "TIPO_PACIENTE", "NOME_CONTRATADO_EXECUTANTE" AS "NOME_CONTRATADO_EXECUTANTE", "CNES_CONTRATADO_EXECUTANTE" AS "CNES_CONTRATADO_EXECUTANTE", CAST("CNPJ_CONTRATADO_EXECUTANTE" AS VARCHAR) AS "CNPJ_CONTRATADO_EXECUTANTE", "TIPO_PRESTADOR" AS "TIPO_PRESTADOR", "FG_RECURSO_PROPRIO" AS "FG_RECURSO_PROPRIO", "NOME_PROFISSIONAL_EXECUTANTE" AS "NOME_PROFISSIONAL_EXECUTANTE", "SG_CONSELHO_PROFISSIONAL_EXECUTANTE" AS "SG_CONSELHO_PROFISSIONAL_EXECUTANTE", "NR_CONSELHO_PROFISSIONAL_EXECUTANTE" AS "NR_CONSELHO_PROFISSIONAL_EXECUTANTE", CAST("SG_UF_PROFISSIONAL_EXECUTANTE" AS VARCHAR) AS "SG_UF_PROFISSIONAL_EXECUTANTE", CAST("CD_CBO_PROFISSIONAL_EXECUTANTE" AS VARCHAR) AS "CD_CBO_PROFISSIONAL_EXECUTANTE", CAST("TIPO_CONSULTA" AS VARCHAR) AS "TIPO_CONSULTA", "TIPO_ACIDENTE" AS "TIPO_ACIDENTE", "NOME_PROFISSIONAL_SOLICITANTE" AS "NOME_PROFISSIONAL_SOLICITANTE", "SG_CONSELHO_PROFISSIONAL_SOLICITANTE" AS "SG_CONSELHO_PROFISSIONAL_SOLICITANTE", "NR_CONSELHO_PROFISSIONAL_SOLICITANTE" AS "NR_CONSELHO_PROFISSIONAL_SOLICITANTE", CAST("SG_UF_PROFISSIONAL_SOLICITANTE" AS VARCHAR) AS "SG_UF_PROFISSIONAL_SOLICITANTE", CAST("CD_CBO_PROFISSIONAL_SOLICITANTE" AS VARCHAR) AS "CD_CBO_PROFISSIONAL_SOLICITANTE", "CD_TECNICA_UTILIZADA" AS "CD_TECNICA_UTILIZADA", "TIPO_PARTICIPACAO" AS "TIPO_PARTICIPACAO", "TIPO_ATENDIMENTO" AS "TIPO_ATENDIMENTO", CAST("CD_CARATER_ATENDIMENTO" AS VARCHAR) AS "CD_CARATER_ATENDIMENTO", "TIPO_ENCERRAMENTO" AS "TIPO_ENCERRAMENTO", rtrim(rtrim(strftime(CAST("DT_EXECUCAO" AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS "DT_EXECUCAO", rtrim(rtrim(strftime(CAST("DT_ATENDIMENTO" AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS "DT_ATENDIMENTO", CAST("NR_SEQ_ITEM" AS VARCHAR) AS "NR_SEQ_ITEM", "CD_ITEM_UNICO" AS "CD_ITEM_UNICO", CAST("TIPO_TABELA" AS VARCHAR) AS "TIPO_TABELA", "CD_SERVICO" AS "CD_SERVICO", "TP_GUIA" AS "TP_GUIA", CAST("TIPO_INTERNACAO" AS VARCHAR) AS "TIPO_INTERNACAO", "TIPO_REGIME_INTERNACAO" AS "TIPO_REGIME_INTERNACAO", "CD_CID" AS "CD_CID", "NR_GUIATISSPRESTADOR" AS "NR_GUIATISSPRESTADOR", "CHAVE_NOTA" AS "CHAVE_NOTA" FROM bronze_lines
