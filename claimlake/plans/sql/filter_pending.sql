SELECT "CHAVE_NOTA", "processStatus", "dateCreated", "lastUpdated", "DT_TRANSACAO", "STATUS", "CD_UNIMED_ORIGEM", "COD_BENEFICIARIO", "NOME_PROFISSIONAL_EXECUTANTE", "SG_CONSELHO_PROFISSIONAL_EXECUTANTE", "NR_CONSELHO_PROFISSIONAL_EXECUTANTE", "SG_UF_PROFISSIONAL_EXECUTANTE", "CD_CBO_PROFISSIONAL_EXECUTANTE", "TP_GUIA", "CD_UNIMED_DESTINO", "FG_RECEM_NATO", "TIPO_PACIENTE", "TIPO_PRESTADOR", "FG_RECURSO_PROPRIO", "TIPO_CONSULTA", "TIPO_ACIDENTE", "NOME_PROFISSIONAL_SOLICITANTE", "SG_CONSELHO_PROFISSIONAL_SOLICITANTE", "NR_CONSELHO_PROFISSIONAL_SOLICITANTE", "SG_UF_PROFISSIONAL_SOLICITANTE", "CD_CBO_PROFISSIONAL_SOLICITANTE", "CD_TECNICA_UTILIZADA", "TIPO_PARTICIPACAO", "CD_CARATER_ATENDIMENTO", "TIPO_ENCERRAMENTO", "TIPO_TABELA", "TIPO_INTERNACAO", "TIPO_REGIME_INTERNACAO", "CD_CID", "NR_GUIATISSPRESTADOR", "reopenedAt" FROM silver_header WHERE processStatus = 'Pending'
