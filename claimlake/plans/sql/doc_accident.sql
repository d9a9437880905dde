SELECT h.CHAVE_NOTA, CAST(json_object('date', '01-02-2024 12:00:00', 'type', json_object('coding', json_array(json_object('code', h.TIPO_ACIDENTE, 'display', coalesce(k.display, ''))))) AS VARCHAR) AS section FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CHAVE_NOTA ORDER BY try_strptime(lastUpdated, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) DESC NULLS LAST, "CHAVE_NOTA" DESC NULLS LAST, "processStatus" DESC NULLS LAST, "dateCreated" DESC NULLS LAST, "lastUpdated" DESC NULLS LAST, "DT_TRANSACAO" DESC NULLS LAST, "STATUS" DESC NULLS LAST, "CD_UNIMED_ORIGEM" DESC NULLS LAST, "COD_BENEFICIARIO" DESC NULLS LAST, "NOME_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "SG_CONSELHO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "NR_CONSELHO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "SG_UF_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "CD_CBO_PROFISSIONAL_EXECUTANTE" DESC NULLS LAST, "TP_GUIA" DESC NULLS LAST, "CD_UNIMED_DESTINO" DESC NULLS LAST, "FG_RECEM_NATO" DESC NULLS LAST, "TIPO_PACIENTE" DESC NULLS LAST, "TIPO_PRESTADOR" DESC NULLS LAST, "FG_RECURSO_PROPRIO" DESC NULLS LAST, "TIPO_CONSULTA" DESC NULLS LAST, "TIPO_ACIDENTE" DESC NULLS LAST, "NOME_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "SG_CONSELHO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "NR_CONSELHO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "SG_UF_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "CD_CBO_PROFISSIONAL_SOLICITANTE" DESC NULLS LAST, "CD_TECNICA_UTILIZADA" DESC NULLS LAST, "TIPO_PARTICIPACAO" DESC NULLS LAST, "CD_CARATER_ATENDIMENTO" DESC NULLS LAST, "TIPO_ENCERRAMENTO" DESC NULLS LAST, "TIPO_TABELA" DESC NULLS LAST, "TIPO_INTERNACAO" DESC NULLS LAST, "TIPO_REGIME_INTERNACAO" DESC NULLS LAST, "CD_CID" DESC NULLS LAST, "NR_GUIATISSPRESTADOR" DESC NULLS LAST, "reopenedAt" DESC NULLS LAST) AS rn FROM silver_header WHERE CHAVE_NOTA IS NOT NULL) WHERE rn = 1) h LEFT JOIN (SELECT DISTINCT domain, code, display FROM code_tables) k ON k.domain = 'TIPO_ACIDENTE' AND k.code = regexp_replace(h.TIPO_ACIDENTE, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')
