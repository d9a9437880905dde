WITH n AS (SELECT "DT_CARGA", "DT_ALTERACAO", "ID_TRANSACAO", "DT_TRANSACAO", "ID_STATUS_TRANSACAO", "STATUS", "CD_UNIMED_ORIGEM", "UNIMED_ORIGEM", "CD_UNIMED_DESTINO", "UNIMED_DESTINO", "CD_UNIMED_BENEFICIARIO", "ID_BENEFICIARIO", "COD_BENEFICIARIO", "FG_RECEM_NATO", "TIPO_PACIENTE", "NOME_CONTRATADO_EXECUTANTE", "CNES_CONTRATADO_EXECUTANTE", "CNPJ_CONTRATADO_EXECUTANTE", "TIPO_PRESTADOR", "FG_RECURSO_PROPRIO", "NOME_PROFISSIONAL_EXECUTANTE", "SG_CONSELHO_PROFISSIONAL_EXECUTANTE", "NR_CONSELHO_PROFISSIONAL_EXECUTANTE", "SG_UF_PROFISSIONAL_EXECUTANTE", "CD_CBO_PROFISSIONAL_EXECUTANTE", "TIPO_CONSULTA", "TIPO_ACIDENTE", "NOME_PROFISSIONAL_SOLICITANTE", "SG_CONSELHO_PROFISSIONAL_SOLICITANTE", "NR_CONSELHO_PROFISSIONAL_SOLICITANTE", "SG_UF_PROFISSIONAL_SOLICITANTE", "CD_CBO_PROFISSIONAL_SOLICITANTE", "CD_TECNICA_UTILIZADA", "TIPO_PARTICIPACAO", "TIPO_ATENDIMENTO", "CD_CARATER_ATENDIMENTO", "TIPO_ENCERRAMENTO", "DT_EXECUCAO", "DT_ATENDIMENTO", "NR_SEQ_ITEM", "CD_ITEM_UNICO", "TIPO_TABELA", "CD_SERVICO", "TP_GUIA", "TIPO_INTERNACAO", "TIPO_REGIME_INTERNACAO", "CD_CID", "NR_GUIATISSPRESTADOR", "CHAVE_NOTA" FROM (SELECT *, row_number() OVER (PARTITION BY CHAVE_NOTA, NR_SEQ_ITEM ORDER BY DT_ALTERACAO DESC NULLS LAST, DT_CARGA DESC NULLS LAST, "DT_CARGA" DESC NULLS LAST, "DT_ALTERACAO" DESC NULLS LAST, "ID_TRANSACAO" DESC NULLS LAST, "DT_TRANSACAO" DESC NULLS LAST, "ID_STATUS_TRANSACAO" DESC NULLS LAST, "STATUS" DESC NULLS LAST, "CD_UNIMED_ORIGEM" DESC NULLS LAST, "UNIMED_ORIGEM" DESC NULLS LAST, "CD_UNIMED_DESTINO" DESC NULLS LAST, "UNIMED_DESTINO" DESC NULLS LAST, "CD_UNIMED_BENEFICIARIO" DESC NULLS LAST, "ID_BENEFICIARIO" DESC NULLS LAST, "COD_BENEFICIARIO" DESC NULLS LAST, "FG_RECEM_NATO" DESC NULLS LAST, "TIPO_PACIENTE" DESC NULLS LAST, "NOME_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "CNES_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "CNPJ_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "TIPO_PRESTADOR" DESC NULLS LAST, "FG_RECURSO_PROPRIO" DESC NULLS LAST, "NOME_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "SG_CONSELHO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "NR_CONSELHO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "SG_UF_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "CD_CBO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "TIPO_CONSULTA" DESC NULLS LAST, "TIPO_ACIDENTE" DESC NULLS LAST, "NOME_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "SG_CONSELHO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "NR_CONSELHO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "SG_UF_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "CD_CBO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "CD_TECNICA_UTILIZADA" DESC NULLS LAST, "TIPO_PARTICIPACAO" DESC NULLS LAST, "TIPO_ATENDIMENTO" DESC NULLS LAST, "CD_CARATER_ATENDIMENTO" DESC NULLS LAST, "TIPO_ENCERRAMENTO" DESC NULLS LAST, "DT_EXECUCAO" DESC NULLS LAST, "DT_ATENDIMENTO" DESC NULLS LAST, "NR_SEQ_ITEM" DESC NULLS LAST, "CD_ITEM_UNICO" DESC NULLS LAST, "TIPO_TABELA" DESC NULLS LAST, "CD_SERVICO" DESC NULLS LAST, "TP_GUIA" DESC NULLS LAST, "TIPO_INTERNACAO" DESC NULLS LAST, "TIPO_REGIME_INTERNACAO" DESC NULLS LAST, "CD_CID" DESC NULLS LAST, "NR_GUIATISSPRESTADOR" DESC NULLS LAST, "CHAVE_NOTA" DESC NULLS LAST) AS rn FROM claim_lines WHERE CHAVE_NOTA IS NOT NULL AND NR_SEQ_ITEM IS NOT NULL) WHERE rn = 1),
t AS (SELECT CASE WHEN NOT EXISTS (SELECT 1 FROM bronze_lines b WHERE b.CHAVE_NOTA = n.CHAVE_NOTA AND b.NR_SEQ_ITEM = n.NR_SEQ_ITEM) THEN 'new' WHEN EXISTS (SELECT 1 FROM bronze_lines b WHERE b."DT_CARGA" IS NOT DISTINCT FROM n."DT_CARGA" AND b."DT_ALTERACAO" IS NOT DISTINCT FROM n."DT_ALTERACAO" AND b."ID_TRANSACAO" IS NOT DISTINCT FROM n."ID_TRANSACAO" AND b."DT_TRANSACAO" IS NOT DISTINCT FROM n."DT_TRANSACAO" AND b."ID_STATUS_TRANSACAO" IS NOT DISTINCT FROM n."ID_STATUS_TRANSACAO" AND b."STATUS" IS NOT DISTINCT FROM n."STATUS" AND b."CD_UNIMED_ORIGEM" IS NOT DISTINCT FROM n."CD_UNIMED_ORIGEM" AND b."UNIMED_ORIGEM" IS NOT DISTINCT FROM n."UNIMED_ORIGEM" AND b."CD_UNIMED_DESTINO" IS NOT DISTINCT FROM n."CD_UNIMED_DESTINO" AND b."UNIMED_DESTINO" IS NOT DISTINCT FROM n."UNIMED_DESTINO" AND b."CD_UNIMED_BENEFICIARIO" IS NOT DISTINCT FROM n."CD_UNIMED_BENEFICIARIO" AND b."ID_BENEFICIARIO" IS NOT DISTINCT FROM n."ID_BENEFICIARIO" AND b."COD_BENEFICIARIO" IS NOT DISTINCT FROM n."COD_BENEFICIARIO" AND b."FG_RECEM_NATO" IS NOT DISTINCT FROM n."FG_RECEM_NATO" AND b."TIPO_PACIENTE" IS NOT DISTINCT FROM n."TIPO_PACIENTE" AND b."NOME_CONTRATADO_EXECUTANTE" IS NOT DISTINCT FROM n."NOME_CONTRATADO_EXECUTANTE" AND b."CNES_CONTRATADO_EXECUTANTE" IS NOT DISTINCT FROM n."CNES_CONTRATADO_EXECUTANTE" AND b."CNPJ_CONTRATADO_EXECUTANTE" IS NOT DISTINCT FROM n."CNPJ_CONTRATADO_EXECUTANTE" AND b."TIPO_PRESTADOR" IS NOT DISTINCT FROM n."TIPO_PRESTADOR" AND b."FG_RECURSO_PROPRIO" IS NOT DISTINCT FROM n."FG_RECURSO_PROPRIO" AND b."NOME_PROFISSIONAL_EXECUTANTE" IS NOT DISTINCT FROM n."NOME_PROFISSIONAL_EXECUTANTE" AND b."SG_CONSELHO_PROFISSIONAL_EXECUTANTE" IS NOT DISTINCT FROM n."SG_CONSELHO_PROFISSIONAL_EXECUTANTE" AND b."NR_CONSELHO_PROFISSIONAL_EXECUTANTE" IS NOT DISTINCT FROM n."NR_CONSELHO_PROFISSIONAL_EXECUTANTE" AND b."SG_UF_PROFISSIONAL_EXECUTANTE" IS NOT DISTINCT FROM n."SG_UF_PROFISSIONAL_EXECUTANTE" AND b."CD_CBO_PROFISSIONAL_EXECUTANTE" IS NOT DISTINCT FROM n."CD_CBO_PROFISSIONAL_EXECUTANTE" AND b."TIPO_CONSULTA" IS NOT DISTINCT FROM n."TIPO_CONSULTA" AND b."TIPO_ACIDENTE" IS NOT DISTINCT FROM n."TIPO_ACIDENTE" AND b."NOME_PROFISSIONAL_SOLICITANTE" IS NOT DISTINCT FROM n."NOME_PROFISSIONAL_SOLICITANTE" AND b."SG_CONSELHO_PROFISSIONAL_SOLICITANTE" IS NOT DISTINCT FROM n."SG_CONSELHO_PROFISSIONAL_SOLICITANTE" AND b."NR_CONSELHO_PROFISSIONAL_SOLICITANTE" IS NOT DISTINCT FROM n."NR_CONSELHO_PROFISSIONAL_SOLICITANTE" AND b."SG_UF_PROFISSIONAL_SOLICITANTE" IS NOT DISTINCT FROM n."SG_UF_PROFISSIONAL_SOLICITANTE" AND b."CD_CBO_PROFISSIONAL_SOLICITANTE" IS NOT DISTINCT FROM n."CD_CBO_PROFISSIONAL_SOLICITANTE" AND b."CD_TECNICA_UTILIZADA" IS NOT DISTINCT FROM n."CD_TECNICA_UTILIZADA" AND b."TIPO_PARTICIPACAO" IS NOT DISTINCT FROM n."TIPO_PARTICIPACAO" AND b."TIPO_ATENDIMENTO" IS NOT DISTINCT FROM n."TIPO_ATENDIMENTO" AND b."CD_CARATER_ATENDIMENTO" IS NOT DISTINCT FROM n."CD_CARATER_ATENDIMENTO" AND b."TIPO_ENCERRAMENTO" IS NOT DISTINCT FROM n."TIPO_ENCERRAMENTO" AND b."DT_EXECUCAO" IS NOT DISTINCT FROM n."DT_EXECUCAO" AND b."DT_ATENDIMENTO" IS NOT DISTINCT FROM n."DT_ATENDIMENTO" AND b."NR_SEQ_ITEM" IS NOT DISTINCT FROM n."NR_SEQ_ITEM" AND b."CD_ITEM_UNICO" IS NOT DISTINCT FROM n."CD_ITEM_UNICO" AND b."TIPO_TABELA" IS NOT DISTINCT FROM n."TIPO_TABELA" AND b."CD_SERVICO" IS NOT DISTINCT FROM n."CD_SERVICO" AND b."TP_GUIA" IS NOT DISTINCT FROM n."TP_GUIA" AND b."TIPO_INTERNACAO" IS NOT DISTINCT FROM n."TIPO_INTERNACAO" AND b."TIPO_REGIME_INTERNACAO" IS NOT DISTINCT FROM n."TIPO_REGIME_INTERNACAO" AND b."CD_CID" IS NOT DISTINCT FROM n."CD_CID" AND b."NR_GUIATISSPRESTADOR" IS NOT DISTINCT FROM n."NR_GUIATISSPRESTADOR" AND b."CHAVE_NOTA" IS NOT DISTINCT FROM n."CHAVE_NOTA") THEN 'unchanged' ELSE 'changed' END AS change FROM n)
SELECT k.change, count(t.change) AS line_count FROM (VALUES ('new'), ('changed'), ('unchanged')) AS k(change) LEFT JOIN t ON t.change = k.change GROUP BY k.change
