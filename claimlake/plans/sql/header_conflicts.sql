WITH l AS (SELECT "DT_CARGA", "DT_ALTERACAO", "ID_TRANSACAO", "DT_TRANSACAO", "ID_STATUS_TRANSACAO", "STATUS", "CD_UNIMED_ORIGEM", "UNIMED_ORIGEM", "CD_UNIMED_DESTINO", "UNIMED_DESTINO", "CD_UNIMED_BENEFICIARIO", "ID_BENEFICIARIO", "COD_BENEFICIARIO", "FG_RECEM_NATO", "TIPO_PACIENTE", "NOME_CONTRATADO_EXECUTANTE", "CNES_CONTRATADO_EXECUTANTE", "CNPJ_CONTRATADO_EXECUTANTE", "TIPO_PRESTADOR", "FG_RECURSO_PROPRIO", "NOME_PROFISSIONAL_EXECUTANTE", "SG_CONSELHO_PROFISSIONAL_EXECUTANTE", "NR_CONSELHO_PROFISSIONAL_EXECUTANTE", "SG_UF_PROFISSIONAL_EXECUTANTE", "CD_CBO_PROFISSIONAL_EXECUTANTE", "TIPO_CONSULTA", "TIPO_ACIDENTE", "NOME_PROFISSIONAL_SOLICITANTE", "SG_CONSELHO_PROFISSIONAL_SOLICITANTE", "NR_CONSELHO_PROFISSIONAL_SOLICITANTE", "SG_UF_PROFISSIONAL_SOLICITANTE", "CD_CBO_PROFISSIONAL_SOLICITANTE", "CD_TECNICA_UTILIZADA", "TIPO_PARTICIPACAO", "TIPO_ATENDIMENTO", "CD_CARATER_ATENDIMENTO", "TIPO_ENCERRAMENTO", "DT_EXECUCAO", "DT_ATENDIMENTO", "NR_SEQ_ITEM", "CD_ITEM_UNICO", "TIPO_TABELA", "CD_SERVICO", "TP_GUIA", "TIPO_INTERNACAO", "TIPO_REGIME_INTERNACAO", "CD_CID", "NR_GUIATISSPRESTADOR", "CHAVE_NOTA" FROM (SELECT *, row_number() OVER (PARTITION BY CHAVE_NOTA, NR_SEQ_ITEM ORDER BY DT_ALTERACAO DESC NULLS LAST, DT_CARGA DESC NULLS LAST, "DT_CARGA" DESC NULLS LAST, "DT_ALTERACAO" DESC NULLS LAST, "ID_TRANSACAO" DESC NULLS LAST, "DT_TRANSACAO" DESC NULLS LAST, "ID_STATUS_TRANSACAO" DESC NULLS LAST, "STATUS" DESC NULLS LAST, "CD_UNIMED_ORIGEM" DESC NULLS LAST, "UNIMED_ORIGEM" DESC NULLS LAST, "CD_UNIMED_DESTINO" DESC NULLS LAST, "UNIMED_DESTINO" DESC NULLS LAST, "CD_UNIMED_BENEFICIARIO" DESC NULLS LAST, "ID_BENEFICIARIO" DESC NULLS LAST, "COD_BENEFICIARIO" DESC NULLS LAST, "FG_RECEM_NATO" DESC NULLS LAST, "TIPO_PACIENTE" DESC NULLS LAST, "NOME_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "CNES_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "CNPJ_CONTRATADO_EXECUTANTE" DESC NULLS LAST, "TIPO_PRESTADOR" DESC NULLS LAST, "FG_RECURSO_PROPRIO" DESC NULLS LAST, "NOME_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "SG_CONSELHO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "NR_CONSELHO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "SG_UF_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "CD_CBO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "TIPO_CONSULTA" DESC NULLS LAST, "TIPO_ACIDENTE" DESC NULLS LAST, "NOME_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "SG_CONSELHO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "NR_CONSELHO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "SG_UF_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "CD_CBO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "CD_TECNICA_UTILIZADA" DESC NULLS LAST, "TIPO_PARTICIPACAO" DESC NULLS LAST, "TIPO_ATENDIMENTO" DESC NULLS LAST, "CD_CARATER_ATENDIMENTO" DESC NULLS LAST, "TIPO_ENCERRAMENTO" DESC NULLS LAST, "DT_EXECUCAO" DESC NULLS LAST, "DT_ATENDIMENTO" DESC NULLS LAST, "NR_SEQ_ITEM" DESC NULLS LAST, "CD_ITEM_UNICO" DESC NULLS LAST, "TIPO_TABELA" DESC NULLS LAST, "CD_SERVICO" DESC NULLS LAST, "TP_GUIA" DESC NULLS LAST, "TIPO_INTERNACAO" DESC NULLS LAST, "TIPO_REGIME_INTERNACAO" DESC NULLS LAST, "CD_CID" DESC NULLS LAST, "NR_GUIATISSPRESTADOR" DESC NULLS LAST, "CHAVE_NOTA" DESC NULLS LAST) AS rn FROM claim_lines WHERE CHAVE_NOTA IS NOT NULL AND NR_SEQ_ITEM IS NOT NULL) WHERE rn = 1),
v AS (SELECT CHAVE_NOTA, 'DT_TRANSACAO' AS column_name, CAST("DT_TRANSACAO" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'STATUS' AS column_name, CAST("STATUS" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'CD_UNIMED_ORIGEM' AS column_name, CAST("CD_UNIMED_ORIGEM" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'COD_BENEFICIARIO' AS column_name, CAST("COD_BENEFICIARIO" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'NOME_PROFISSIONAL_EXECUTANTE' AS column_name, CAST("NOME_PROFISSIONAL_EXECUTANTE" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'SG_CONSELHO_PROFISSIONAL_EXECUTANTE' AS column_name, CAST("SG_CONSELHO_PROFISSIONAL_EXECUTANTE" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'NR_CONSELHO_PROFISSIONAL_EXECUTANTE' AS column_name, CAST("NR_CONSELHO_PROFISSIONAL_EXECUTANTE" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'SG_UF_PROFISSIONAL_EXECUTANTE' AS column_name, CAST("SG_UF_PROFISSIONAL_EXECUTANTE" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'CD_CBO_PROFISSIONAL_EXECUTANTE' AS column_name, CAST("CD_CBO_PROFISSIONAL_EXECUTANTE" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'TP_GUIA' AS column_name, CAST("TP_GUIA" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'CD_UNIMED_DESTINO' AS column_name, CAST("CD_UNIMED_DESTINO" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'FG_RECEM_NATO' AS column_name, CAST("FG_RECEM_NATO" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'TIPO_PACIENTE' AS column_name, CAST("TIPO_PACIENTE" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'TIPO_PRESTADOR' AS column_name, CAST("TIPO_PRESTADOR" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'FG_RECURSO_PROPRIO' AS column_name, CAST("FG_RECURSO_PROPRIO" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'TIPO_CONSULTA' AS column_name, CAST("TIPO_CONSULTA" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'TIPO_ACIDENTE' AS column_name, CAST("TIPO_ACIDENTE" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'NOME_PROFISSIONAL_SOLICITANTE' AS column_name, CAST("NOME_PROFISSIONAL_SOLICITANTE" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'SG_CONSELHO_PROFISSIONAL_SOLICITANTE' AS column_name, CAST("SG_CONSELHO_PROFISSIONAL_SOLICITANTE" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'NR_CONSELHO_PROFISSIONAL_SOLICITANTE' AS column_name, CAST("NR_CONSELHO_PROFISSIONAL_SOLICITANTE" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'SG_UF_PROFISSIONAL_SOLICITANTE' AS column_name, CAST("SG_UF_PROFISSIONAL_SOLICITANTE" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'CD_CBO_PROFISSIONAL_SOLICITANTE' AS column_name, CAST("CD_CBO_PROFISSIONAL_SOLICITANTE" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'CD_TECNICA_UTILIZADA' AS column_name, CAST("CD_TECNICA_UTILIZADA" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'TIPO_PARTICIPACAO' AS column_name, CAST("TIPO_PARTICIPACAO" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'CD_CARATER_ATENDIMENTO' AS column_name, CAST("CD_CARATER_ATENDIMENTO" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'TIPO_ENCERRAMENTO' AS column_name, CAST("TIPO_ENCERRAMENTO" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'TIPO_TABELA' AS column_name, CAST("TIPO_TABELA" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'TIPO_INTERNACAO' AS column_name, CAST("TIPO_INTERNACAO" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'TIPO_REGIME_INTERNACAO' AS column_name, CAST("TIPO_REGIME_INTERNACAO" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'CD_CID' AS column_name, CAST("CD_CID" AS VARCHAR) AS value FROM l
UNION ALL SELECT CHAVE_NOTA, 'NR_GUIATISSPRESTADOR' AS column_name, CAST("NR_GUIATISSPRESTADOR" AS VARCHAR) AS value FROM l)
SELECT CHAVE_NOTA, column_name, count(*) AS value_count FROM (SELECT DISTINCT CHAVE_NOTA, column_name, value FROM v) GROUP BY CHAVE_NOTA, column_name HAVING count(*) > 1
