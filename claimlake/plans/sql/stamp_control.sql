SELECT CHAVE_NOTA, 'Pending' AS processStatus, '2024-02-01 12:00:00' AS dateCreated, '2024-02-01 12:00:00' AS lastUpdated, rtrim(rtrim(strftime(CAST("DT_TRANSACAO" AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS "DT_TRANSACAO", "STATUS" AS "STATUS", CAST("CD_UNIMED_ORIGEM" AS VARCHAR) AS "CD_UNIMED_ORIGEM", "COD_BENEFICIARIO" AS "COD_BENEFICIARIO", "NOME_PROFISSIONAL_EXECUTANTE" AS "NOME_PROFISSIONAL_EXECUTANTE", "SG_CONSELHO_PROFISSIONAL_EXECUTANTE" AS "SG_CONSELHO_PROFISSIONAL_EXECUTANTE", "NR_CONSELHO_PROFISSIONAL_EXECUTANTE" AS "NR_CONSELHO_PROFISSIONAL_EXECUTANTE", CAST("SG_UF_PROFISSIONAL_EXECUTANTE" AS VARCHAR) AS "SG_UF_PROFISSIONAL_EXECUTANTE", CAST("CD_CBO_PROFISSIONAL_EXECUTANTE" AS VARCHAR) AS "CD_CBO_PROFISSIONAL_EXECUTANTE", "TP_GUIA" AS "TP_GUIA", CAST("CD_UNIMED_DESTINO" AS VARCHAR) AS "CD_UNIMED_DESTINO", "FG_RECEM_NATO" AS "FG_RECEM_NATO", CAST("TIPO_PACIENTE" AS VARCHAR) AS "TIPO_PACIENTE", "TIPO_PRESTADOR" AS "TIPO_PRESTADOR", "FG_RECURSO_PROPRIO" AS "FG_RECURSO_PROPRIO", CAST("TIPO_CONSULTA" AS VARCHAR) AS "TIPO_CONSULTA", "TIPO_ACIDENTE" AS "TIPO_ACIDENTE", "NOME_PROFISSIONAL_SOLICITANTE" AS "NOME_PROFISSIONAL_SOLICITANTE", "SG_CONSELHO_PROFISSIONAL_SOLICITANTE" AS "SG_CONSELHO_PROFISSIONAL_SOLICITANTE", "NR_CONSELHO_PROFISSIONAL_SOLICITANTE" AS "NR_CONSELHO_PROFISSIONAL_SOLICITANTE", CAST("SG_UF_PROFISSIONAL_SOLICITANTE" AS VARCHAR) AS "SG_UF_PROFISSIONAL_SOLICITANTE", CAST("CD_CBO_PROFISSIONAL_SOLICITANTE" AS VARCHAR) AS "CD_CBO_PROFISSIONAL_SOLICITANTE", "CD_TECNICA_UTILIZADA" AS "CD_TECNICA_UTILIZADA", "TIPO_PARTICIPACAO" AS "TIPO_PARTICIPACAO", CAST("CD_CARATER_ATENDIMENTO" AS VARCHAR) AS "CD_CARATER_ATENDIMENTO", "TIPO_ENCERRAMENTO" AS "TIPO_ENCERRAMENTO", CAST("TIPO_TABELA" AS VARCHAR) AS "TIPO_TABELA", CAST("TIPO_INTERNACAO" AS VARCHAR) AS "TIPO_INTERNACAO", "TIPO_REGIME_INTERNACAO" AS "TIPO_REGIME_INTERNACAO", "CD_CID" AS "CD_CID", "NR_GUIATISSPRESTADOR" AS "NR_GUIATISSPRESTADOR" FROM bronze_lines
