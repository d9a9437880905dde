SELECT "CHAVE_NOTA", "processStatus", "dateCreated", "lastUpdated", "DT_TRANSACAO", "STATUS", "CD_UNIMED_ORIGEM", "COD_BENEFICIARIO", "NOME_PROFISSIONAL_EXECUTANTE", "SG_CONSELHO_PROFISSIONAL_EXECUTANTE", "NR_CONSELHO_PROFISSIONAL_EXECUTANTE", "SG_UF_PROFISSIONAL_EXECUTANTE", "CD_CBO_PROFISSIONAL_EXECUTANTE", "TP_GUIA", "CD_UNIMED_DESTINO", "FG_RECEM_NATO", "TIPO_PACIENTE", "TIPO_PRESTADOR", "FG_RECURSO_PROPRIO", "TIPO_CONSULTA", "TIPO_ACIDENTE", "NOME_PROFISSIONAL_SOLICITANTE", "SG_CONSELHO_PROFISSIONAL_SOLICITANTE", "NR_CONSELHO_PROFISSIONAL_SOLICITANTE", "SG_UF_PROFISSIONAL_SOLICITANTE", "CD_CBO_PROFISSIONAL_SOLICITANTE", "CD_TECNICA_UTILIZADA", "TIPO_PARTICIPACAO", "CD_CARATER_ATENDIMENTO", "TIPO_ENCERRAMENTO", "TIPO_TABELA", "TIPO_INTERNACAO", "TIPO_REGIME_INTERNACAO", "CD_CID", "NR_GUIATISSPRESTADOR", "reopenedAt" FROM silver_header WHERE CHAVE_NOTA IS NULL OR CHAVE_NOTA NOT IN (SELECT CHAVE_NOTA FROM (SELECT v.CHAVE_NOTA FROM (SELECT CHAVE_NOTA, rtrim(rtrim(strftime(CAST("DT_TRANSACAO" AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS "DT_TRANSACAO", "STATUS" AS "STATUS", CAST("CD_UNIMED_ORIGEM" AS VARCHAR) AS "CD_UNIMED_ORIGEM", "COD_BENEFICIARIO" AS "COD_BENEFICIARIO", "NOME_PROFISSIONAL_EXECUTANTE" AS "NOME_PROFISSIONAL_EXECUTANTE", "SG_CONSELHO_PROFISSIONAL_EXECUTANTE" AS "SG_CONSELHO_PROFISSIONAL_EXECUTANTE", "NR_CONSELHO_PROFISSIONAL_EXECUTANTE" AS "NR_CONSELHO_PROFISSIONAL_EXECUTANTE", CAST("SG_UF_PROFISSIONAL_EXECUTANTE" AS VARCHAR) AS "SG_UF_PROFISSIONAL_EXECUTANTE", CAST("CD_CBO_PROFISSIONAL_EXECUTANTE" AS VARCHAR) AS "CD_CBO_PROFISSIONAL_EXECUTANTE", "TP_GUIA" AS "TP_GUIA", CAST("CD_UNIMED_DESTINO" AS VARCHAR) AS "CD_UNIMED_DESTINO", "FG_RECEM_NATO" AS "FG_RECEM_NATO", CAST("TIPO_PACIENTE" AS VARCHAR) AS "TIPO_PACIENTE", "TIPO_PRESTADOR" AS "TIPO_PRESTADOR", "FG_RECURSO_PROPRIO" AS "FG_RECURSO_PROPRIO", CAST("TIPO_CONSULTA" AS VARCHAR) AS "TIPO_CONSULTA", "TIPO_ACIDENTE" AS "TIPO_ACIDENTE", "NOME_PROFISSIONAL_SOLICITANTE" AS "NOME_PROFISSIONAL_SOLICITANTE", "SG_CONSELHO_PROFISSIONAL_SOLICITANTE" AS "SG_CONSELHO_PROFISSIONAL_SOLICITANTE", "NR_CONSELHO_PROFISSIONAL_SOLICITANTE" AS "NR_CONSELHO_PROFISSIONAL_SOLICITANTE", CAST("SG_UF_PROFISSIONAL_SOLICITANTE" AS VARCHAR) AS "SG_UF_PROFISSIONAL_SOLICITANTE", CAST("CD_CBO_PROFISSIONAL_SOLICITANTE" AS VARCHAR) AS "CD_CBO_PROFISSIONAL_SOLICITANTE", "CD_TECNICA_UTILIZADA" AS "CD_TECNICA_UTILIZADA", "TIPO_PARTICIPACAO" AS "TIPO_PARTICIPACAO", CAST("CD_CARATER_ATENDIMENTO" AS VARCHAR) AS "CD_CARATER_ATENDIMENTO", "TIPO_ENCERRAMENTO" AS "TIPO_ENCERRAMENTO", CAST("TIPO_TABELA" AS VARCHAR) AS "TIPO_TABELA", CAST("TIPO_INTERNACAO" AS VARCHAR) AS "TIPO_INTERNACAO", "TIPO_REGIME_INTERNACAO" AS "TIPO_REGIME_INTERNACAO", "CD_CID" AS "CD_CID", "NR_GUIATISSPRESTADOR" AS "NR_GUIATISSPRESTADOR" FROM (SELECT *, row_number() OVER (PARTITION BY CHAVE_NOTA ORDER BY DT_ALTERACAO DESC NULLS LAST, NR_SEQ_ITEM ASC NULLS LAST, "DT_CARGA" DESC NULLS LAST, "DT_ALTERACAO" DESC NULLS LAST, "ID_TRANSACAO" DESC NULLS LAST, "DT_TRANSACAO" DESC NULLS LAST, "ID_STATUS_TRANSACAO" DESC NULLS LAST, "STATUS" DESC NULLS LAST, "CD_UNIMED_ORIGEM" DESC NULLS LAST, "UNIMED_ORIGEM" DESC NULLS LAST, "CD_UNIMED_DESTINO" DESC NULLS LAST, "UNIMED_DESTINO" DESC NULLS LAST, "CD_UNIMED_BENEFICIARIO" DESC NULLS LAST, "ID_BENEFICIARIO" DESC NULLS LAST, "COD_BENEFICIARIO" DESC NULLS LAST, "FG_RECEM_NATO" DESC NULLS LAST, "TIPO_PACIENTE" DESC NULLS LAST, "NOME_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "CNES_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "CNPJ_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "TIPO_PRESTADOR" DESC NULLS LAST, "FG_RECURSO_PROPRIO" DESC NULLS LAST, "NOME_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "SG_CONSELHO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "NR_CONSELHO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "SG_UF_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "CD_CBO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "TIPO_CONSULTA" DESC NULLS LAST, "TIPO_ACIDENTE" DESC NULLS LAST, "NOME_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "SG_CONSELHO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "NR_CONSELHO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "SG_UF_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "CD_CBO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "CD_TECNICA_UTILIZADA" DESC NULLS LAST, "TIPO_PARTICIPACAO" DESC NULLS LAST, "TIPO_ATENDIMENTO" DESC NULLS LAST, "CD_CARATER_ATENDIMENTO" DESC NULLS LAST, "TIPO_ENCERRAMENTO" DESC NULLS LAST, "DT_EXECUCAO" DESC NULLS LAST, "DT_ATENDIMENTO" DESC NULLS LAST, "NR_SEQ_ITEM" DESC NULLS LAST, "CD_ITEM_UNICO" DESC NULLS LAST, "TIPO_TABELA" DESC NULLS LAST, "CD_SERVICO" DESC NULLS LAST, "TP_GUIA" DESC NULLS LAST, "TIPO_INTERNACAO" DESC NULLS LAST, "TIPO_REGIME_INTERNACAO" DESC NULLS LAST, "CD_CID" DESC NULLS LAST, "NR_GUIATISSPRESTADOR" DESC NULLS LAST, "CHAVE_NOTA" DESC NULLS LAST) AS rn FROM bronze_lines WHERE CHAVE_NOTA IS NOT NULL) WHERE rn = 1) v WHERE NOT EXISTS (SELECT 1 FROM silver_header s WHERE s.CHAVE_NOTA = v.CHAVE_NOTA AND s."DT_TRANSACAO" IS NOT DISTINCT FROM v."DT_TRANSACAO" AND s."STATUS" IS NOT DISTINCT FROM v."STATUS" AND s."CD_UNIMED_ORIGEM" IS NOT DISTINCT FROM v."CD_UNIMED_ORIGEM" AND s."COD_BENEFICIARIO" IS NOT DISTINCT FROM v."COD_BENEFICIARIO" AND s."NOME_PROFISSIONAL_EXECUTANTE" IS NOT DISTINCT FROM v."NOME_PROFISSIONAL_EXECUTANTE" AND s."SG_CONSELHO_PROFISSIONAL_EXECUTANTE" IS NOT DISTINCT FROM v."SG_CONSELHO_PROFISSIONAL_EXECUTANTE" AND s."NR_CONSELHO_PROFISSIONAL_EXECUTANTE" IS NOT DISTINCT FROM v."NR_CONSELHO_PROFISSIONAL_EXECUTANTE" AND s."SG_UF_PROFISSIONAL_EXECUTANTE" IS NOT DISTINCT FROM v."SG_UF_PROFISSIONAL_EXECUTANTE" AND s."CD_CBO_PROFISSIONAL_EXECUTANTE" IS NOT DISTINCT FROM v."CD_CBO_PROFISSIONAL_EXECUTANTE" AND s."TP_GUIA" IS NOT DISTINCT FROM v."TP_GUIA" AND s."CD_UNIMED_DESTINO" IS NOT DISTINCT FROM v."CD_UNIMED_DESTINO" AND s."FG_RECEM_NATO" IS NOT DISTINCT FROM v."FG_RECEM_NATO" AND s."TIPO_PACIENTE" IS NOT DISTINCT FROM v."TIPO_PACIENTE" AND s."TIPO_PRESTADOR" IS NOT DISTINCT FROM v."TIPO_PRESTADOR" AND s."FG_RECURSO_PROPRIO" IS NOT DISTINCT FROM v."FG_RECURSO_PROPRIO" AND s."TIPO_CONSULTA" IS NOT DISTINCT FROM v."TIPO_CONSULTA" AND s."TIPO_ACIDENTE" IS NOT DISTINCT FROM v."TIPO_ACIDENTE" AND s."NOME_PROFISSIONAL_SOLICITANTE" IS NOT DISTINCT FROM v."NOME_PROFISSIONAL_SOLICITANTE" AND s."SG_CONSELHO_PROFISSIONAL_SOLICITANTE" IS NOT DISTINCT FROM v."SG_CONSELHO_PROFISSIONAL_SOLICITANTE" AND s."NR_CONSELHO_PROFISSIONAL_SOLICITANTE" IS NOT DISTINCT FROM v."NR_CONSELHO_PROFISSIONAL_SOLICITANTE" AND s."SG_UF_PROFISSIONAL_SOLICITANTE" IS NOT DISTINCT FROM v."SG_UF_PROFISSIONAL_SOLICITANTE" AND s."CD_CBO_PROFISSIONAL_SOLICITANTE" IS NOT DISTINCT FROM v."CD_CBO_PROFISSIONAL_SOLICITANTE" AND s."CD_TECNICA_UTILIZADA" IS NOT DISTINCT FROM v."CD_TECNICA_UTILIZADA" AND s."TIPO_PARTICIPACAO" IS NOT DISTINCT FROM v."TIPO_PARTICIPACAO" AND s."CD_CARATER_ATENDIMENTO" IS NOT DISTINCT FROM v."CD_CARATER_ATENDIMENTO" AND s."TIPO_ENCERRAMENTO" IS NOT DISTINCT FROM v."TIPO_ENCERRAMENTO" AND s."TIPO_TABELA" IS NOT DISTINCT FROM v."TIPO_TABELA" AND s."TIPO_INTERNACAO" IS NOT DISTINCT FROM v."TIPO_INTERNACAO" AND s."TIPO_REGIME_INTERNACAO" IS NOT DISTINCT FROM v."TIPO_REGIME_INTERNACAO" AND s."CD_CID" IS NOT DISTINCT FROM v."CD_CID" AND s."NR_GUIATISSPRESTADOR" IS NOT DISTINCT FROM v."NR_GUIATISSPRESTADOR")) UNION SELECT CHAVE_NOTA FROM (SELECT DISTINCT v.CHAVE_NOTA FROM (SELECT CHAVE_NOTA, "NOME_CONTRATADO_EXECUTANTE" AS "NOME_CONTRATADO_EXECUTANTE", "CD_SERVICO" AS "CD_SERVICO", CAST("CNPJ_CONTRATADO_EXECUTANTE" AS VARCHAR) AS "CNPJ_CONTRATADO_EXECUTANTE", rtrim(rtrim(strftime(CAST("DT_ATENDIMENTO" AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS "DT_ATENDIMENTO", "TIPO_ATENDIMENTO" AS "TIPO_ATENDIMENTO", NR_SEQ_ITEM FROM (SELECT "DT_CARGA", "DT_ALTERACAO", "ID_TRANSACAO", "DT_TRANSACAO", "ID_STATUS_TRANSACAO", "STATUS", "CD_UNIMED_ORIGEM", "UNIMED_ORIGEM", "CD_UNIMED_DESTINO", "UNIMED_DESTINO", "CD_UNIMED_BENEFICIARIO", "ID_BENEFICIARIO", "COD_BENEFICIARIO", "FG_RECEM_NATO", "TIPO_PACIENTE", "NOME_CONTRATADO_EXECUTANTE", "CNES_CONTRATADO_EXECUTANTE", "CNPJ_CONTRATADO_EXECUTANTE", "TIPO_PRESTADOR", "FG_RECURSO_PROPRIO", "NOME_PROFISSIONAL_EXECUTANTE", "SG_CONSELHO_PROFISSIONAL_EXECUTANTE", "NR_CONSELHO_PROFISSIONAL_EXECUTANTE", "SG_UF_PROFISSIONAL_EXECUTANTE", "CD_CBO_PROFISSIONAL_EXECUTANTE", "TIPO_CONSULTA", "TIPO_ACIDENTE", "NOME_PROFISSIONAL_SOLICITANTE", "SG_CONSELHO_PROFISSIONAL_SOLICITANTE", "NR_CONSELHO_PROFISSIONAL_SOLICITANTE", "SG_UF_PROFISSIONAL_SOLICITANTE", "CD_CBO_PROFISSIONAL_SOLICITANTE", "CD_TECNICA_UTILIZADA", "TIPO_PARTICIPACAO", "TIPO_ATENDIMENTO", "CD_CARATER_ATENDIMENTO", "TIPO_ENCERRAMENTO", "DT_EXECUCAO", "DT_ATENDIMENTO", "NR_SEQ_ITEM", "CD_ITEM_UNICO", "TIPO_TABELA", "CD_SERVICO", "TP_GUIA", "TIPO_INTERNACAO", "TIPO_REGIME_INTERNACAO", "CD_CID", "NR_GUIATISSPRESTADOR", "CHAVE_NOTA" FROM (SELECT *, row_number() OVER (PARTITION BY CHAVE_NOTA, NR_SEQ_ITEM ORDER BY DT_ALTERACAO DESC NULLS LAST, DT_CARGA DESC NULLS LAST, "DT_CARGA" DESC NULLS LAST, "DT_ALTERACAO" DESC NULLS LAST, "ID_TRANSACAO" DESC NULLS LAST, "DT_TRANSACAO" DESC NULLS LAST, "ID_STATUS_TRANSACAO" DESC NULLS LAST, "STATUS" DESC NULLS LAST, "CD_UNIMED_ORIGEM" DESC NULLS LAST, "UNIMED_ORIGEM" DESC NULLS LAST, "CD_UNIMED_DESTINO" DESC NULLS LAST, "UNIMED_DESTINO" DESC NULLS LAST, "CD_UNIMED_BENEFICIARIO" DESC NULLS LAST, "ID_BENEFICIARIO" DESC NULLS LAST, "COD_BENEFICIARIO" DESC NULLS LAST, "FG_RECEM_NATO" DESC NULLS LAST, "TIPO_PACIENTE" DESC NULLS LAST, "NOME_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "CNES_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "CNPJ_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "TIPO_PRESTADOR" DESC NULLS LAST, "FG_RECURSO_PROPRIO" DESC NULLS LAST, "NOME_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "SG_CONSELHO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "NR_CONSELHO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "SG_UF_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "CD_CBO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "TIPO_CONSULTA" DESC NULLS LAST, "TIPO_ACIDENTE" DESC NULLS LAST, "NOME_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "SG_CONSELHO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "NR_CONSELHO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "SG_UF_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "CD_CBO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "CD_TECNICA_UTILIZADA" DESC NULLS LAST, "TIPO_PARTICIPACAO" DESC NULLS LAST, "TIPO_ATENDIMENTO" DESC NULLS LAST, "CD_CARATER_ATENDIMENTO" DESC NULLS LAST, "TIPO_ENCERRAMENTO" DESC NULLS LAST, "DT_EXECUCAO" DESC NULLS LAST, "DT_ATENDIMENTO" DESC NULLS LAST, "NR_SEQ_ITEM" DESC NULLS LAST, "CD_ITEM_UNICO" DESC NULLS LAST, "TIPO_TABELA" DESC NULLS LAST, "CD_SERVICO" DESC NULLS LAST, "TP_GUIA" DESC NULLS LAST, "TIPO_INTERNACAO" DESC NULLS LAST, "TIPO_REGIME_INTERNACAO" DESC NULLS LAST, "CD_CID" DESC NULLS LAST, "NR_GUIATISSPRESTADOR" DESC NULLS LAST, "CHAVE_NOTA" DESC NULLS LAST) AS rn FROM bronze_lines WHERE CHAVE_NOTA IS NOT NULL AND NR_SEQ_ITEM IS NOT NULL) WHERE rn = 1)) v WHERE NOT EXISTS (SELECT 1 FROM silver_item s WHERE s.CHAVE_NOTA = v.CHAVE_NOTA AND s.NR_SEQ_ITEM = v.NR_SEQ_ITEM AND s."NOME_CONTRATADO_EXECUTANTE" IS NOT DISTINCT FROM v."NOME_CONTRATADO_EXECUTANTE" AND s."CD_SERVICO" IS NOT DISTINCT FROM v."CD_SERVICO" AND s."CNPJ_CONTRATADO_EXECUTANTE" IS NOT DISTINCT FROM v."CNPJ_CONTRATADO_EXECUTANTE" AND s."DT_ATENDIMENTO" IS NOT DISTINCT FROM v."DT_ATENDIMENTO" AND s."TIPO_ATENDIMENTO" IS NOT DISTINCT FROM v."TIPO_ATENDIMENTO")))
UNION ALL SELECT v.CHAVE_NOTA, 'Pending' AS processStatus, coalesce((SELECT arg_min(s.dateCreated, try_strptime(s.dateCreated, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])) FROM silver_header s WHERE s.CHAVE_NOTA = v.CHAVE_NOTA), '2024-02-01 12:00:00') AS dateCreated, '2024-02-01 12:00:00' AS lastUpdated, v."DT_TRANSACAO", v."STATUS", v."CD_UNIMED_ORIGEM", v."COD_BENEFICIARIO", v."NOME_PROFISSIONAL_EXECUTANTE", v."SG_CONSELHO_PROFISSIONAL_EXECUTANTE", v."NR_CONSELHO_PROFISSIONAL_EXECUTANTE", v."SG_UF_PROFISSIONAL_EXECUTANTE", v."CD_CBO_PROFISSIONAL_EXECUTANTE", v."TP_GUIA", v."CD_UNIMED_DESTINO", v."FG_RECEM_NATO", v."TIPO_PACIENTE", v."TIPO_PRESTADOR", v."FG_RECURSO_PROPRIO", v."TIPO_CONSULTA", v."TIPO_ACIDENTE", v."NOME_PROFISSIONAL_SOLICITANTE", v."SG_CONSELHO_PROFISSIONAL_SOLICITANTE", v."NR_CONSELHO_PROFISSIONAL_SOLICITANTE", v."SG_UF_PROFISSIONAL_SOLICITANTE", v."CD_CBO_PROFISSIONAL_SOLICITANTE", v."CD_TECNICA_UTILIZADA", v."TIPO_PARTICIPACAO", v."CD_CARATER_ATENDIMENTO", v."TIPO_ENCERRAMENTO", v."TIPO_TABELA", v."TIPO_INTERNACAO", v."TIPO_REGIME_INTERNACAO", v."CD_CID", v."NR_GUIATISSPRESTADOR", CAST(TIMESTAMP '2024-02-01 12:00:00' AS TIMESTAMPTZ) AS reopenedAt FROM (SELECT CHAVE_NOTA, rtrim(rtrim(strftime(CAST("DT_TRANSACAO" AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS "DT_TRANSACAO", "STATUS" AS "STATUS", CAST("CD_UNIMED_ORIGEM" AS VARCHAR) AS "CD_UNIMED_ORIGEM", "COD_BENEFICIARIO" AS "COD_BENEFICIARIO", "NOME_PROFISSIONAL_EXECUTANTE" AS "NOME_PROFISSIONAL_EXECUTANTE", "SG_CONSELHO_PROFISSIONAL_EXECUTANTE" AS "SG_CONSELHO_PROFISSIONAL_EXECUTANTE", "NR_CONSELHO_PROFISSIONAL_EXECUTANTE" AS "NR_CONSELHO_PROFISSIONAL_EXECUTANTE", CAST("SG_UF_PROFISSIONAL_EXECUTANTE" AS VARCHAR) AS "SG_UF_PROFISSIONAL_EXECUTANTE", CAST("CD_CBO_PROFISSIONAL_EXECUTANTE" AS VARCHAR) AS "CD_CBO_PROFISSIONAL_EXECUTANTE", "TP_GUIA" AS "TP_GUIA", CAST("CD_UNIMED_DESTINO" AS VARCHAR) AS "CD_UNIMED_DESTINO", "FG_RECEM_NATO" AS "FG_RECEM_NATO", CAST("TIPO_PACIENTE" AS VARCHAR) AS "TIPO_PACIENTE", "TIPO_PRESTADOR" AS "TIPO_PRESTADOR", "FG_RECURSO_PROPRIO" AS "FG_RECURSO_PROPRIO", CAST("TIPO_CONSULTA" AS VARCHAR) AS "TIPO_CONSULTA", "TIPO_ACIDENTE" AS "TIPO_ACIDENTE", "NOME_PROFISSIONAL_SOLICITANTE" AS "NOME_PROFISSIONAL_SOLICITANTE", "SG_CONSELHO_PROFISSIONAL_SOLICITANTE" AS "SG_CONSELHO_PROFISSIONAL_SOLICITANTE", "NR_CONSELHO_PROFISSIONAL_SOLICITANTE" AS "NR_CONSELHO_PROFISSIONAL_SOLICITANTE", CAST("SG_UF_PROFISSIONAL_SOLICITANTE" AS VARCHAR) AS "SG_UF_PROFISSIONAL_SOLICITANTE", CAST("CD_CBO_PROFISSIONAL_SOLICITANTE" AS VARCHAR) AS "CD_CBO_PROFISSIONAL_SOLICITANTE", "CD_TECNICA_UTILIZADA" AS "CD_TECNICA_UTILIZADA", "TIPO_PARTICIPACAO" AS "TIPO_PARTICIPACAO", CAST("CD_CARATER_ATENDIMENTO" AS VARCHAR) AS "CD_CARATER_ATENDIMENTO", "TIPO_ENCERRAMENTO" AS "TIPO_ENCERRAMENTO", CAST("TIPO_TABELA" AS VARCHAR) AS "TIPO_TABELA", CAST("TIPO_INTERNACAO" AS VARCHAR) AS "TIPO_INTERNACAO", "TIPO_REGIME_INTERNACAO" AS "TIPO_REGIME_INTERNACAO", "CD_CID" AS "CD_CID", "NR_GUIATISSPRESTADOR" AS "NR_GUIATISSPRESTADOR" FROM (SELECT *, row_number() OVER (PARTITION BY CHAVE_NOTA ORDER BY DT_ALTERACAO DESC NULLS LAST, NR_SEQ_ITEM ASC NULLS LAST, "DT_CARGA" DESC NULLS LAST, "DT_ALTERACAO" DESC NULLS LAST, "ID_TRANSACAO" DESC NULLS LAST, "DT_TRANSACAO" DESC NULLS LAST, "ID_STATUS_TRANSACAO" DESC NULLS LAST, "STATUS" DESC NULLS LAST, "CD_UNIMED_ORIGEM" DESC NULLS LAST, "UNIMED_ORIGEM" DESC NULLS LAST, "CD_UNIMED_DESTINO" DESC NULLS LAST, "UNIMED_DESTINO" DESC NULLS LAST, "CD_UNIMED_BENEFICIARIO" DESC NULLS LAST, "ID_BENEFICIARIO" DESC NULLS LAST, "COD_BENEFICIARIO" DESC NULLS LAST, "FG_RECEM_NATO" DESC NULLS LAST, "TIPO_PACIENTE" DESC NULLS LAST, "NOME_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "CNES_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "CNPJ_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "TIPO_PRESTADOR" DESC NULLS LAST, "FG_RECURSO_PROPRIO" DESC NULLS LAST, "NOME_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "SG_CONSELHO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "NR_CONSELHO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "SG_UF_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "CD_CBO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "TIPO_CONSULTA" DESC NULLS LAST, "TIPO_ACIDENTE" DESC NULLS LAST, "NOME_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "SG_CONSELHO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "NR_CONSELHO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "SG_UF_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "CD_CBO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "CD_TECNICA_UTILIZADA" DESC NULLS LAST, "TIPO_PARTICIPACAO" DESC NULLS LAST, "TIPO_ATENDIMENTO" DESC NULLS LAST, "CD_CARATER_ATENDIMENTO" DESC NULLS LAST, "TIPO_ENCERRAMENTO" DESC NULLS LAST, "DT_EXECUCAO" DESC NULLS LAST, "DT_ATENDIMENTO" DESC NULLS LAST, "NR_SEQ_ITEM" DESC NULLS LAST, "CD_ITEM_UNICO" DESC NULLS LAST, "TIPO_TABELA" DESC NULLS LAST, "CD_SERVICO" DESC NULLS LAST, "TP_GUIA" DESC NULLS LAST, "TIPO_INTERNACAO" DESC NULLS LAST, "TIPO_REGIME_INTERNACAO" DESC NULLS LAST, "CD_CID" DESC NULLS LAST, "NR_GUIATISSPRESTADOR" DESC NULLS LAST, "CHAVE_NOTA" DESC NULLS LAST) AS rn FROM bronze_lines WHERE CHAVE_NOTA IS NOT NULL) WHERE rn = 1) v WHERE v.CHAVE_NOTA IN (SELECT CHAVE_NOTA FROM (SELECT v.CHAVE_NOTA FROM (SELECT CHAVE_NOTA, rtrim(rtrim(strftime(CAST("DT_TRANSACAO" AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS "DT_TRANSACAO", "STATUS" AS "STATUS", CAST("CD_UNIMED_ORIGEM" AS VARCHAR) AS "CD_UNIMED_ORIGEM", "COD_BENEFICIARIO" AS "COD_BENEFICIARIO", "NOME_PROFISSIONAL_EXECUTANTE" AS "NOME_PROFISSIONAL_EXECUTANTE", "SG_CONSELHO_PROFISSIONAL_EXECUTANTE" AS "SG_CONSELHO_PROFISSIONAL_EXECUTANTE", "NR_CONSELHO_PROFISSIONAL_EXECUTANTE" AS "NR_CONSELHO_PROFISSIONAL_EXECUTANTE", CAST("SG_UF_PROFISSIONAL_EXECUTANTE" AS VARCHAR) AS "SG_UF_PROFISSIONAL_EXECUTANTE", CAST("CD_CBO_PROFISSIONAL_EXECUTANTE" AS VARCHAR) AS "CD_CBO_PROFISSIONAL_EXECUTANTE", "TP_GUIA" AS "TP_GUIA", CAST("CD_UNIMED_DESTINO" AS VARCHAR) AS "CD_UNIMED_DESTINO", "FG_RECEM_NATO" AS "FG_RECEM_NATO", CAST("TIPO_PACIENTE" AS VARCHAR) AS "TIPO_PACIENTE", "TIPO_PRESTADOR" AS "TIPO_PRESTADOR", "FG_RECURSO_PROPRIO" AS "FG_RECURSO_PROPRIO", CAST("TIPO_CONSULTA" AS VARCHAR) AS "TIPO_CONSULTA", "TIPO_ACIDENTE" AS "TIPO_ACIDENTE", "NOME_PROFISSIONAL_SOLICITANTE" AS "NOME_PROFISSIONAL_SOLICITANTE", "SG_CONSELHO_PROFISSIONAL_SOLICITANTE" AS "SG_CONSELHO_PROFISSIONAL_SOLICITANTE", "NR_CONSELHO_PROFISSIONAL_SOLICITANTE" AS "NR_CONSELHO_PROFISSIONAL_SOLICITANTE", CAST("SG_UF_PROFISSIONAL_SOLICITANTE" AS VARCHAR) AS "SG_UF_PROFISSIONAL_SOLICITANTE", CAST("CD_CBO_PROFISSIONAL_SOLICITANTE" AS VARCHAR) AS "CD_CBO_PROFISSIONAL_SOLICITANTE", "CD_TECNICA_UTILIZADA" AS "CD_TECNICA_UTILIZADA", "TIPO_PARTICIPACAO" AS "TIPO_PARTICIPACAO", CAST("CD_CARATER_ATENDIMENTO" AS VARCHAR) AS "CD_CARATER_ATENDIMENTO", "TIPO_ENCERRAMENTO" AS "TIPO_ENCERRAMENTO", CAST("TIPO_TABELA" AS VARCHAR) AS "TIPO_TABELA", CAST("TIPO_INTERNACAO" AS VARCHAR) AS "TIPO_INTERNACAO", "TIPO_REGIME_INTERNACAO" AS "TIPO_REGIME_INTERNACAO", "CD_CID" AS "CD_CID", "NR_GUIATISSPRESTADOR" AS "NR_GUIATISSPRESTADOR" FROM (SELECT *, row_number() OVER (PARTITION BY CHAVE_NOTA ORDER BY DT_ALTERACAO DESC NULLS LAST, NR_SEQ_ITEM ASC NULLS LAST, "DT_CARGA" DESC NULLS LAST, "DT_ALTERACAO" DESC NULLS LAST, "ID_TRANSACAO" DESC NULLS LAST, "DT_TRANSACAO" DESC NULLS LAST, "ID_STATUS_TRANSACAO" DESC NULLS LAST, "STATUS" DESC NULLS LAST, "CD_UNIMED_ORIGEM" DESC NULLS LAST, "UNIMED_ORIGEM" DESC NULLS LAST, "CD_UNIMED_DESTINO" DESC NULLS LAST, "UNIMED_DESTINO" DESC NULLS LAST, "CD_UNIMED_BENEFICIARIO" DESC NULLS LAST, "ID_BENEFICIARIO" DESC NULLS LAST, "COD_BENEFICIARIO" DESC NULLS LAST, "FG_RECEM_NATO" DESC NULLS LAST, "TIPO_PACIENTE" DESC NULLS LAST, "NOME_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "CNES_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "CNPJ_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "TIPO_PRESTADOR" DESC NULLS LAST, "FG_RECURSO_PROPRIO" DESC NULLS LAST, "NOME_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "SG_CONSELHO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "NR_CONSELHO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "SG_UF_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "CD_CBO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "TIPO_CONSULTA" DESC NULLS LAST, "TIPO_ACIDENTE" DESC NULLS LAST, "NOME_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "SG_CONSELHO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "NR_CONSELHO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "SG_UF_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "CD_CBO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "CD_TECNICA_UTILIZADA" DESC NULLS LAST, "TIPO_PARTICIPACAO" DESC NULLS LAST, "TIPO_ATENDIMENTO" DESC NULLS LAST, "CD_CARATER_ATENDIMENTO" DESC NULLS LAST, "TIPO_ENCERRAMENTO" DESC NULLS LAST, "DT_EXECUCAO" DESC NULLS LAST, "DT_ATENDIMENTO" DESC NULLS LAST, "NR_SEQ_ITEM" DESC NULLS LAST, "CD_ITEM_UNICO" DESC NULLS LAST, "TIPO_TABELA" DESC NULLS LAST, "CD_SERVICO" DESC NULLS LAST, "TP_GUIA" DESC NULLS LAST, "TIPO_INTERNACAO" DESC NULLS LAST, "TIPO_REGIME_INTERNACAO" DESC NULLS LAST, "CD_CID" DESC NULLS LAST, "NR_GUIATISSPRESTADOR" DESC NULLS LAST, "CHAVE_NOTA" DESC NULLS LAST) AS rn FROM bronze_lines WHERE CHAVE_NOTA IS NOT NULL) WHERE rn = 1) v WHERE NOT EXISTS (SELECT 1 FROM silver_header s WHERE s.CHAVE_NOTA = v.CHAVE_NOTA AND s."DT_TRANSACAO" IS NOT DISTINCT FROM v."DT_TRANSACAO" AND s."STATUS" IS NOT DISTINCT FROM v."STATUS" AND s."CD_UNIMED_ORIGEM" IS NOT DISTINCT FROM v."CD_UNIMED_ORIGEM" AND s."COD_BENEFICIARIO" IS NOT DISTINCT FROM v."COD_BENEFICIARIO" AND s."NOME_PROFISSIONAL_EXECUTANTE" IS NOT DISTINCT FROM v."NOME_PROFISSIONAL_EXECUTANTE" AND s."SG_CONSELHO_PROFISSIONAL_EXECUTANTE" IS NOT DISTINCT FROM v."SG_CONSELHO_PROFISSIONAL_EXECUTANTE" AND s."NR_CONSELHO_PROFISSIONAL_EXECUTANTE" IS NOT DISTINCT FROM v."NR_CONSELHO_PROFISSIONAL_EXECUTANTE" AND s."SG_UF_PROFISSIONAL_EXECUTANTE" IS NOT DISTINCT FROM v."SG_UF_PROFISSIONAL_EXECUTANTE" AND s."CD_CBO_PROFISSIONAL_EXECUTANTE" IS NOT DISTINCT FROM v."CD_CBO_PROFISSIONAL_EXECUTANTE" AND s."TP_GUIA" IS NOT DISTINCT FROM v."TP_GUIA" AND s."CD_UNIMED_DESTINO" IS NOT DISTINCT FROM v."CD_UNIMED_DESTINO" AND s."FG_RECEM_NATO" IS NOT DISTINCT FROM v."FG_RECEM_NATO" AND s."TIPO_PACIENTE" IS NOT DISTINCT FROM v."TIPO_PACIENTE" AND s."TIPO_PRESTADOR" IS NOT DISTINCT FROM v."TIPO_PRESTADOR" AND s."FG_RECURSO_PROPRIO" IS NOT DISTINCT FROM v."FG_RECURSO_PROPRIO" AND s."TIPO_CONSULTA" IS NOT DISTINCT FROM v."TIPO_CONSULTA" AND s."TIPO_ACIDENTE" IS NOT DISTINCT FROM v."TIPO_ACIDENTE" AND s."NOME_PROFISSIONAL_SOLICITANTE" IS NOT DISTINCT FROM v."NOME_PROFISSIONAL_SOLICITANTE" AND s."SG_CONSELHO_PROFISSIONAL_SOLICITANTE" IS NOT DISTINCT FROM v."SG_CONSELHO_PROFISSIONAL_SOLICITANTE" AND s."NR_CONSELHO_PROFISSIONAL_SOLICITANTE" IS NOT DISTINCT FROM v."NR_CONSELHO_PROFISSIONAL_SOLICITANTE" AND s."SG_UF_PROFISSIONAL_SOLICITANTE" IS NOT DISTINCT FROM v."SG_UF_PROFISSIONAL_SOLICITANTE" AND s."CD_CBO_PROFISSIONAL_SOLICITANTE" IS NOT DISTINCT FROM v."CD_CBO_PROFISSIONAL_SOLICITANTE" AND s."CD_TECNICA_UTILIZADA" IS NOT DISTINCT FROM v."CD_TECNICA_UTILIZADA" AND s."TIPO_PARTICIPACAO" IS NOT DISTINCT FROM v."TIPO_PARTICIPACAO" AND s."CD_CARATER_ATENDIMENTO" IS NOT DISTINCT FROM v."CD_CARATER_ATENDIMENTO" AND s."TIPO_ENCERRAMENTO" IS NOT DISTINCT FROM v."TIPO_ENCERRAMENTO" AND s."TIPO_TABELA" IS NOT DISTINCT FROM v."TIPO_TABELA" AND s."TIPO_INTERNACAO" IS NOT DISTINCT FROM v."TIPO_INTERNACAO" AND s."TIPO_REGIME_INTERNACAO" IS NOT DISTINCT FROM v."TIPO_REGIME_INTERNACAO" AND s."CD_CID" IS NOT DISTINCT FROM v."CD_CID" AND s."NR_GUIATISSPRESTADOR" IS NOT DISTINCT FROM v."NR_GUIATISSPRESTADOR")) UNION SELECT CHAVE_NOTA FROM (SELECT DISTINCT v.CHAVE_NOTA FROM (SELECT CHAVE_NOTA, "NOME_CONTRATADO_EXECUTANTE" AS "NOME_CONTRATADO_EXECUTANTE", "CD_SERVICO" AS "CD_SERVICO", CAST("CNPJ_CONTRATADO_EXECUTANTE" AS VARCHAR) AS "CNPJ_CONTRATADO_EXECUTANTE", rtrim(rtrim(strftime(CAST("DT_ATENDIMENTO" AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS "DT_ATENDIMENTO", "TIPO_ATENDIMENTO" AS "TIPO_ATENDIMENTO", NR_SEQ_ITEM FROM (SELECT "DT_CARGA", "DT_ALTERACAO", "ID_TRANSACAO", "DT_TRANSACAO", "ID_STATUS_TRANSACAO", "STATUS", "CD_UNIMED_ORIGEM", "UNIMED_ORIGEM", "CD_UNIMED_DESTINO", "UNIMED_DESTINO", "CD_UNIMED_BENEFICIARIO", "ID_BENEFICIARIO", "COD_BENEFICIARIO", "FG_RECEM_NATO", "TIPO_PACIENTE", "NOME_CONTRATADO_EXECUTANTE", "CNES_CONTRATADO_EXECUTANTE", "CNPJ_CONTRATADO_EXECUTANTE", "TIPO_PRESTADOR", "FG_RECURSO_PROPRIO", "NOME_PROFISSIONAL_EXECUTANTE", "SG_CONSELHO_PROFISSIONAL_EXECUTANTE", "NR_CONSELHO_PROFISSIONAL_EXECUTANTE", "SG_UF_PROFISSIONAL_EXECUTANTE", "CD_CBO_PROFISSIONAL_EXECUTANTE", "TIPO_CONSULTA", "TIPO_ACIDENTE", "NOME_PROFISSIONAL_SOLICITANTE", "SG_CONSELHO_PROFISSIONAL_SOLICITANTE", "NR_CONSELHO_PROFISSIONAL_SOLICITANTE", "SG_UF_PROFISSIONAL_SOLICITANTE", "CD_CBO_PROFISSIONAL_SOLICITANTE", "CD_TECNICA_UTILIZADA", "TIPO_PARTICIPACAO", "TIPO_ATENDIMENTO", "CD_CARATER_ATENDIMENTO", "TIPO_ENCERRAMENTO", "DT_EXECUCAO", "DT_ATENDIMENTO", "NR_SEQ_ITEM", "CD_ITEM_UNICO", "TIPO_TABELA", "CD_SERVICO", "TP_GUIA", "TIPO_INTERNACAO", "TIPO_REGIME_INTERNACAO", "CD_CID", "NR_GUIATISSPRESTADOR", "CHAVE_NOTA" FROM (SELECT *, row_number() OVER (PARTITION BY CHAVE_NOTA, NR_SEQ_ITEM ORDER BY DT_ALTERACAO DESC NULLS LAST, DT_CARGA DESC NULLS LAST, "DT_CARGA" DESC NULLS LAST, "DT_ALTERACAO" DESC NULLS LAST, "ID_TRANSACAO" DESC NULLS LAST, "DT_TRANSACAO" DESC NULLS LAST, "ID_STATUS_TRANSACAO" DESC NULLS LAST, "STATUS" DESC NULLS LAST, "CD_UNIMED_ORIGEM" DESC NULLS LAST, "UNIMED_ORIGEM" DESC NULLS LAST, "CD_UNIMED_DESTINO" DESC NULLS LAST, "UNIMED_DESTINO" DESC NULLS LAST, "CD_UNIMED_BENEFICIARIO" DESC NULLS LAST, "ID_BENEFICIARIO" DESC NULLS LAST, "COD_BENEFICIARIO" DESC NULLS LAST, "FG_RECEM_NATO" DESC NULLS LAST, "TIPO_PACIENTE" DESC NULLS LAST, "NOME_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "CNES_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "CNPJ_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "TIPO_PRESTADOR" DESC NULLS LAST, "FG_RECURSO_PROPRIO" DESC NULLS LAST, "NOME_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "SG_CONSELHO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "NR_CONSELHO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "SG_UF_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "CD_CBO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "TIPO_CONSULTA" DESC NULLS LAST, "TIPO_ACIDENTE" DESC NULLS LAST, "NOME_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "SG_CONSELHO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "NR_CONSELHO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "SG_UF_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "CD_CBO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "CD_TECNICA_UTILIZADA" DESC NULLS LAST, "TIPO_PARTICIPACAO" DESC NULLS LAST, "TIPO_ATENDIMENTO" DESC NULLS LAST, "CD_CARATER_ATENDIMENTO" DESC NULLS LAST, "TIPO_ENCERRAMENTO" DESC NULLS LAST, "DT_EXECUCAO" DESC NULLS LAST, "DT_ATENDIMENTO" DESC NULLS LAST, "NR_SEQ_ITEM" DESC NULLS LAST, "CD_ITEM_UNICO" DESC NULLS LAST, "TIPO_TABELA" DESC NULLS LAST, "CD_SERVICO" DESC NULLS LAST, "TP_GUIA" DESC NULLS LAST, "TIPO_INTERNACAO" DESC NULLS LAST, "TIPO_REGIME_INTERNACAO" DESC NULLS LAST, "CD_CID" DESC NULLS LAST, "NR_GUIATISSPRESTADOR" DESC NULLS LAST, "CHAVE_NOTA" DESC NULLS LAST) AS rn FROM bronze_lines WHERE CHAVE_NOTA IS NOT NULL AND NR_SEQ_ITEM IS NOT NULL) WHERE rn = 1)) v WHERE NOT EXISTS (SELECT 1 FROM silver_item s WHERE s.CHAVE_NOTA = v.CHAVE_NOTA AND s.NR_SEQ_ITEM = v.NR_SEQ_ITEM AND s."NOME_CONTRATADO_EXECUTANTE" IS NOT DISTINCT FROM v."NOME_CONTRATADO_EXECUTANTE" AND s."CD_SERVICO" IS NOT DISTINCT FROM v."CD_SERVICO" AND s."CNPJ_CONTRATADO_EXECUTANTE" IS NOT DISTINCT FROM v."CNPJ_CONTRATADO_EXECUTANTE" AND s."DT_ATENDIMENTO" IS NOT DISTINCT FROM v."DT_ATENDIMENTO" AND s."TIPO_ATENDIMENTO" IS NOT DISTINCT FROM v."TIPO_ATENDIMENTO")))
