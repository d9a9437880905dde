WITH kept AS (SELECT "CHAVE_NOTA", "processStatus", "dateCreated", "lastUpdated", "NOME_CONTRATADO_EXECUTANTE", "CD_SERVICO", "CNPJ_CONTRATADO_EXECUTANTE", "DT_ATENDIMENTO", "TIPO_ATENDIMENTO", "NR_SEQ_ITEM" FROM (SELECT s.*, row_number() OVER (PARTITION BY s.CHAVE_NOTA, s.NR_SEQ_ITEM ORDER BY try_strptime(s.lastUpdated, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) DESC NULLS LAST, s."CHAVE_NOTA" DESC NULLS LAST, s."processStatus" DESC NULLS LAST, s."dateCreated" DESC NULLS LAST, s."lastUpdated" DESC NULLS LAST, s."NOME_CONTRATADO_EXECUTANTE" DESC NULLS LAST, s."CD_SERVICO" DESC NULLS LAST, s."CNPJ_CONTRATADO_EXECUTANTE" DESC NULLS LAST, s."DT_ATENDIMENTO" DESC NULLS LAST, s."TIPO_ATENDIMENTO" DESC NULLS LAST, s."NR_SEQ_ITEM" DESC NULLS LAST) AS rn FROM silver_item s JOIN (SELECT CHAVE_NOTA, "NOME_CONTRATADO_EXECUTANTE" AS "NOME_CONTRATADO_EXECUTANTE", "CD_SERVICO" AS "CD_SERVICO", CAST("CNPJ_CONTRATADO_EXECUTANTE" AS VARCHAR) AS "CNPJ_CONTRATADO_EXECUTANTE", rtrim(rtrim(strftime(CAST("DT_ATENDIMENTO" AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS "DT_ATENDIMENTO", "TIPO_ATENDIMENTO" AS "TIPO_ATENDIMENTO", NR_SEQ_ITEM FROM (SELECT "DT_CARGA", "DT_ALTERACAO", "ID_TRANSACAO", "DT_TRANSACAO", "ID_STATUS_TRANSACAO", "STATUS", "CD_UNIMED_ORIGEM", "UNIMED_ORIGEM", "CD_UNIMED_DESTINO", "UNIMED_DESTINO", "CD_UNIMED_BENEFICIARIO", "ID_BENEFICIARIO", "COD_BENEFICIARIO", "FG_RECEM_NATO", "TIPO_PACIENTE", "NOME_CONTRATADO_EXECUTANTE", "CNES_CONTRATADO_EXECUTANTE", "CNPJ_CONTRATADO_EXECUTANTE", "TIPO_PRESTADOR", "FG_RECURSO_PROPRIO", "NOME_PROFISSIONAL_EXECUTANTE", "SG_CONSELHO_PROFISSIONAL_EXECUTANTE", "NR_CONSELHO_PROFISSIONAL_EXECUTANTE", "SG_UF_PROFISSIONAL_EXECUTANTE", "CD_CBO_PROFISSIONAL_EXECUTANTE", "TIPO_CONSULTA", "TIPO_ACIDENTE", "NOME_PROFISSIONAL_SOLICITANTE", "SG_CONSELHO_PROFISSIONAL_SOLICITANTE", "NR_CONSELHO_PROFISSIONAL_SOLICITANTE", "SG_UF_PROFISSIONAL_SOLICITANTE", "CD_CBO_PROFISSIONAL_SOLICITANTE", "CD_TECNICA_UTILIZADA", "TIPO_PARTICIPACAO", "TIPO_ATENDIMENTO", "CD_CARATER_ATENDIMENTO", "TIPO_ENCERRAMENTO", "DT_EXECUCAO", "DT_ATENDIMENTO", "NR_SEQ_ITEM", "CD_ITEM_UNICO", "TIPO_TABELA", "CD_SERVICO", "TP_GUIA", "TIPO_INTERNACAO", "TIPO_REGIME_INTERNACAO", "CD_CID", "NR_GUIATISSPRESTADOR", "CHAVE_NOTA" FROM (SELECT *, row_number() OVER (PARTITION BY CHAVE_NOTA, NR_SEQ_ITEM ORDER BY DT_ALTERACAO DESC NULLS LAST, DT_CARGA DESC NULLS LAST, "DT_CARGA" DESC NULLS LAST, "DT_ALTERACAO" DESC NULLS LAST, "ID_TRANSACAO" DESC NULLS LAST, "DT_TRANSACAO" DESC NULLS LAST, "ID_STATUS_TRANSACAO" DESC NULLS LAST, "STATUS" DESC NULLS LAST, "CD_UNIMED_ORIGEM" DESC NULLS LAST, "UNIMED_ORIGEM" DESC NULLS LAST, "CD_UNIMED_DESTINO" DESC NULLS LAST, "UNIMED_DESTINO" DESC NULLS LAST, "CD_UNIMED_BENEFICIARIO" DESC NULLS LAST, "ID_BENEFICIARIO" DESC NULLS LAST, "COD_BENEFICIARIO" DESC NULLS LAST, "FG_RECEM_NATO" DESC NULLS LAST, "TIPO_PACIENTE" DESC NULLS LAST, "NOME_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "CNES_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "CNPJ_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "TIPO_PRESTADOR" DESC NULLS LAST, "FG_RECURSO_PROPRIO" DESC NULLS LAST, "NOME_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "SG_CONSELHO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "NR_CONSELHO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "SG_UF_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "CD_CBO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "TIPO_CONSULTA" DESC NULLS LAST, "TIPO_ACIDENTE" DESC NULLS LAST, "NOME_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "SG_CONSELHO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "NR_CONSELHO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "SG_UF_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "CD_CBO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "CD_TECNICA_UTILIZADA" DESC NULLS LAST, "TIPO_PARTICIPACAO" DESC NULLS LAST, "TIPO_ATENDIMENTO" DESC NULLS LAST, "CD_CARATER_ATENDIMENTO" DESC NULLS LAST, "TIPO_ENCERRAMENTO" DESC NULLS LAST, "DT_EXECUCAO" DESC NULLS LAST, "DT_ATENDIMENTO" DESC NULLS LAST, "NR_SEQ_ITEM" DESC NULLS LAST, "CD_ITEM_UNICO" DESC NULLS LAST, "TIPO_TABELA" DESC NULLS LAST, "CD_SERVICO" DESC NULLS LAST, "TP_GUIA" DESC NULLS LAST, "TIPO_INTERNACAO" DESC NULLS LAST, "TIPO_REGIME_INTERNACAO" DESC NULLS LAST, "CD_CID" DESC NULLS LAST, "NR_GUIATISSPRESTADOR" DESC NULLS LAST, "CHAVE_NOTA" DESC NULLS LAST) AS rn FROM bronze_lines WHERE CHAVE_NOTA IS NOT NULL AND NR_SEQ_ITEM IS NOT NULL) WHERE rn = 1)) v ON s.CHAVE_NOTA = v.CHAVE_NOTA AND s.NR_SEQ_ITEM = v.NR_SEQ_ITEM AND s."NOME_CONTRATADO_EXECUTANTE" IS NOT DISTINCT FROM v."NOME_CONTRATADO_EXECUTANTE" AND s."CD_SERVICO" IS NOT DISTINCT FROM v."CD_SERVICO" AND s."CNPJ_CONTRATADO_EXECUTANTE" IS NOT DISTINCT FROM v."CNPJ_CONTRATADO_EXECUTANTE" AND s."DT_ATENDIMENTO" IS NOT DISTINCT FROM v."DT_ATENDIMENTO" AND s."TIPO_ATENDIMENTO" IS NOT DISTINCT FROM v."TIPO_ATENDIMENTO") WHERE rn = 1)
SELECT "CHAVE_NOTA", "processStatus", "dateCreated", "lastUpdated", "NOME_CONTRATADO_EXECUTANTE", "CD_SERVICO", "CNPJ_CONTRATADO_EXECUTANTE", "DT_ATENDIMENTO", "TIPO_ATENDIMENTO", "NR_SEQ_ITEM" FROM silver_item s WHERE s.CHAVE_NOTA IS NULL OR s.NR_SEQ_ITEM IS NULL OR NOT EXISTS (SELECT 1 FROM (SELECT CHAVE_NOTA, "NOME_CONTRATADO_EXECUTANTE" AS "NOME_CONTRATADO_EXECUTANTE", "CD_SERVICO" AS "CD_SERVICO", CAST("CNPJ_CONTRATADO_EXECUTANTE" AS VARCHAR) AS "CNPJ_CONTRATADO_EXECUTANTE", rtrim(rtrim(strftime(CAST("DT_ATENDIMENTO" AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS "DT_ATENDIMENTO", "TIPO_ATENDIMENTO" AS "TIPO_ATENDIMENTO", NR_SEQ_ITEM FROM (SELECT "DT_CARGA", "DT_ALTERACAO", "ID_TRANSACAO", "DT_TRANSACAO", "ID_STATUS_TRANSACAO", "STATUS", "CD_UNIMED_ORIGEM", "UNIMED_ORIGEM", "CD_UNIMED_DESTINO", "UNIMED_DESTINO", "CD_UNIMED_BENEFICIARIO", "ID_BENEFICIARIO", "COD_BENEFICIARIO", "FG_RECEM_NATO", "TIPO_PACIENTE", "NOME_CONTRATADO_EXECUTANTE", "CNES_CONTRATADO_EXECUTANTE", "CNPJ_CONTRATADO_EXECUTANTE", "TIPO_PRESTADOR", "FG_RECURSO_PROPRIO", "NOME_PROFISSIONAL_EXECUTANTE", "SG_CONSELHO_PROFISSIONAL_EXECUTANTE", "NR_CONSELHO_PROFISSIONAL_EXECUTANTE", "SG_UF_PROFISSIONAL_EXECUTANTE", "CD_CBO_PROFISSIONAL_EXECUTANTE", "TIPO_CONSULTA", "TIPO_ACIDENTE", "NOME_PROFISSIONAL_SOLICITANTE", "SG_CONSELHO_PROFISSIONAL_SOLICITANTE", "NR_CONSELHO_PROFISSIONAL_SOLICITANTE", "SG_UF_PROFISSIONAL_SOLICITANTE", "CD_CBO_PROFISSIONAL_SOLICITANTE", "CD_TECNICA_UTILIZADA", "TIPO_PARTICIPACAO", "TIPO_ATENDIMENTO", "CD_CARATER_ATENDIMENTO", "TIPO_ENCERRAMENTO", "DT_EXECUCAO", "DT_ATENDIMENTO", "NR_SEQ_ITEM", "CD_ITEM_UNICO", "TIPO_TABELA", "CD_SERVICO", "TP_GUIA", "TIPO_INTERNACAO", "TIPO_REGIME_INTERNACAO", "CD_CID", "NR_GUIATISSPRESTADOR", "CHAVE_NOTA" FROM (SELECT *, row_number() OVER (PARTITION BY CHAVE_NOTA, NR_SEQ_ITEM ORDER BY DT_ALTERACAO DESC NULLS LAST, DT_CARGA DESC NULLS LAST, "DT_CARGA" DESC NULLS LAST, "DT_ALTERACAO" DESC NULLS LAST, "ID_TRANSACAO" DESC NULLS LAST, "DT_TRANSACAO" DESC NULLS LAST, "ID_STATUS_TRANSACAO" DESC NULLS LAST, "STATUS" DESC NULLS LAST, "CD_UNIMED_ORIGEM" DESC NULLS LAST, "UNIMED_ORIGEM" DESC NULLS LAST, "CD_UNIMED_DESTINO" DESC NULLS LAST, "UNIMED_DESTINO" DESC NULLS LAST, "CD_UNIMED_BENEFICIARIO" DESC NULLS LAST, "ID_BENEFICIARIO" DESC NULLS LAST, "COD_BENEFICIARIO" DESC NULLS LAST, "FG_RECEM_NATO" DESC NULLS LAST, "TIPO_PACIENTE" DESC NULLS LAST, "NOME_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "CNES_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "CNPJ_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "TIPO_PRESTADOR" DESC NULLS LAST, "FG_RECURSO_PROPRIO" DESC NULLS LAST, "NOME_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "SG_CONSELHO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "NR_CONSELHO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "SG_UF_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "CD_CBO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "TIPO_CONSULTA" DESC NULLS LAST, "TIPO_ACIDENTE" DESC NULLS LAST, "NOME_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "SG_CONSELHO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "NR_CONSELHO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "SG_UF_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "CD_CBO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "CD_TECNICA_UTILIZADA" DESC NULLS LAST, "TIPO_PARTICIPACAO" DESC NULLS LAST, "TIPO_ATENDIMENTO" DESC NULLS LAST, "CD_CARATER_ATENDIMENTO" DESC NULLS LAST, "TIPO_ENCERRAMENTO" DESC NULLS LAST, "DT_EXECUCAO" DESC NULLS LAST, "DT_ATENDIMENTO" DESC NULLS LAST, "NR_SEQ_ITEM" DESC NULLS LAST, "CD_ITEM_UNICO" DESC NULLS LAST, "TIPO_TABELA" DESC NULLS LAST, "CD_SERVICO" DESC NULLS LAST, "TP_GUIA" DESC NULLS LAST, "TIPO_INTERNACAO" DESC NULLS LAST, "TIPO_REGIME_INTERNACAO" DESC NULLS LAST, "CD_CID" DESC NULLS LAST, "NR_GUIATISSPRESTADOR" DESC NULLS LAST, "CHAVE_NOTA" DESC NULLS LAST) AS rn FROM bronze_lines WHERE CHAVE_NOTA IS NOT NULL AND NR_SEQ_ITEM IS NOT NULL) WHERE rn = 1)) v WHERE v.CHAVE_NOTA = s.CHAVE_NOTA AND v.NR_SEQ_ITEM = s.NR_SEQ_ITEM)
UNION ALL SELECT * FROM kept
UNION ALL SELECT v.CHAVE_NOTA, 'Pending', coalesce((SELECT arg_min(s.dateCreated, try_strptime(s.dateCreated, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])) FROM silver_item s WHERE s.CHAVE_NOTA = v.CHAVE_NOTA AND s.NR_SEQ_ITEM = v.NR_SEQ_ITEM), '2024-02-01 12:00:00'), '2024-02-01 12:00:00', v."NOME_CONTRATADO_EXECUTANTE", v."CD_SERVICO", v."CNPJ_CONTRATADO_EXECUTANTE", v."DT_ATENDIMENTO", v."TIPO_ATENDIMENTO", v.NR_SEQ_ITEM FROM (SELECT CHAVE_NOTA, "NOME_CONTRATADO_EXECUTANTE" AS "NOME_CONTRATADO_EXECUTANTE", "CD_SERVICO" AS "CD_SERVICO", CAST("CNPJ_CONTRATADO_EXECUTANTE" AS VARCHAR) AS "CNPJ_CONTRATADO_EXECUTANTE", rtrim(rtrim(strftime(CAST("DT_ATENDIMENTO" AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS "DT_ATENDIMENTO", "TIPO_ATENDIMENTO" AS "TIPO_ATENDIMENTO", NR_SEQ_ITEM FROM (SELECT "DT_CARGA", "DT_ALTERACAO", "ID_TRANSACAO", "DT_TRANSACAO", "ID_STATUS_TRANSACAO", "STATUS", "CD_UNIMED_ORIGEM", "UNIMED_ORIGEM", "CD_UNIMED_DESTINO", "UNIMED_DESTINO", "CD_UNIMED_BENEFICIARIO", "ID_BENEFICIARIO", "COD_BENEFICIARIO", "FG_RECEM_NATO", "TIPO_PACIENTE", "NOME_CONTRATADO_EXECUTANTE", "CNES_CONTRATADO_EXECUTANTE", "CNPJ_CONTRATADO_EXECUTANTE", "TIPO_PRESTADOR", "FG_RECURSO_PROPRIO", "NOME_PROFISSIONAL_EXECUTANTE", "SG_CONSELHO_PROFISSIONAL_EXECUTANTE", "NR_CONSELHO_PROFISSIONAL_EXECUTANTE", "SG_UF_PROFISSIONAL_EXECUTANTE", "CD_CBO_PROFISSIONAL_EXECUTANTE", "TIPO_CONSULTA", "TIPO_ACIDENTE", "NOME_PROFISSIONAL_SOLICITANTE", "SG_CONSELHO_PROFISSIONAL_SOLICITANTE", "NR_CONSELHO_PROFISSIONAL_SOLICITANTE", "SG_UF_PROFISSIONAL_SOLICITANTE", "CD_CBO_PROFISSIONAL_SOLICITANTE", "CD_TECNICA_UTILIZADA", "TIPO_PARTICIPACAO", "TIPO_ATENDIMENTO", "CD_CARATER_ATENDIMENTO", "TIPO_ENCERRAMENTO", "DT_EXECUCAO", "DT_ATENDIMENTO", "NR_SEQ_ITEM", "CD_ITEM_UNICO", "TIPO_TABELA", "CD_SERVICO", "TP_GUIA", "TIPO_INTERNACAO", "TIPO_REGIME_INTERNACAO", "CD_CID", "NR_GUIATISSPRESTADOR", "CHAVE_NOTA" FROM (SELECT *, row_number() OVER (PARTITION BY CHAVE_NOTA, NR_SEQ_ITEM ORDER BY DT_ALTERACAO DESC NULLS LAST, DT_CARGA DESC NULLS LAST, "DT_CARGA" DESC NULLS LAST, "DT_ALTERACAO" DESC NULLS LAST, "ID_TRANSACAO" DESC NULLS LAST, "DT_TRANSACAO" DESC NULLS LAST, "ID_STATUS_TRANSACAO" DESC NULLS LAST, "STATUS" DESC NULLS LAST, "CD_UNIMED_ORIGEM" DESC NULLS LAST, "UNIMED_ORIGEM" DESC NULLS LAST, "CD_UNIMED_DESTINO" DESC NULLS LAST, "UNIMED_DESTINO" DESC NULLS LAST, "CD_UNIMED_BENEFICIARIO" DESC NULLS LAST, "ID_BENEFICIARIO" DESC NULLS LAST, "COD_BENEFICIARIO" DESC NULLS LAST, "FG_RECEM_NATO" DESC NULLS LAST, "TIPO_PACIENTE" DESC NULLS LAST, "NOME_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "CNES_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "CNPJ_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "TIPO_PRESTADOR" DESC NULLS LAST, "FG_RECURSO_PROPRIO" DESC NULLS LAST, "NOME_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "SG_CONSELHO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "NR_CONSELHO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "SG_UF_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "CD_CBO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "TIPO_CONSULTA" DESC NULLS LAST, "TIPO_ACIDENTE" DESC NULLS LAST, "NOME_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "SG_CONSELHO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "NR_CONSELHO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "SG_UF_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "CD_CBO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "CD_TECNICA_UTILIZADA" DESC NULLS LAST, "TIPO_PARTICIPACAO" DESC NULLS LAST, "TIPO_ATENDIMENTO" DESC NULLS LAST, "CD_CARATER_ATENDIMENTO" DESC NULLS LAST, "TIPO_ENCERRAMENTO" DESC NULLS LAST, "DT_EXECUCAO" DESC NULLS LAST, "DT_ATENDIMENTO" DESC NULLS LAST, "NR_SEQ_ITEM" DESC NULLS LAST, "CD_ITEM_UNICO" DESC NULLS LAST, "TIPO_TABELA" DESC NULLS LAST, "CD_SERVICO" DESC NULLS LAST, "TP_GUIA" DESC NULLS LAST, "TIPO_INTERNACAO" DESC NULLS LAST, "TIPO_REGIME_INTERNACAO" DESC NULLS LAST, "CD_CID" DESC NULLS LAST, "NR_GUIATISSPRESTADOR" DESC NULLS LAST, "CHAVE_NOTA" DESC NULLS LAST) AS rn FROM bronze_lines WHERE CHAVE_NOTA IS NOT NULL AND NR_SEQ_ITEM IS NOT NULL) WHERE rn = 1)) v WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.CHAVE_NOTA = v.CHAVE_NOTA AND k.NR_SEQ_ITEM = v.NR_SEQ_ITEM)
