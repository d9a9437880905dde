SELECT h.CHAVE_NOTA, 1 AS slot, h."FG_RECEM_NATO" AS raw, k.display AS label FROM silver_header h JOIN (SELECT DISTINCT domain, code, display FROM code_tables) k ON k.domain = 'FG_RECEM_NATO' AND k.code = upper(regexp_replace(h."FG_RECEM_NATO", '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'))
UNION ALL SELECT h.CHAVE_NOTA, 2 AS slot, h."TIPO_PRESTADOR" AS raw, k.display AS label FROM silver_header h JOIN (SELECT DISTINCT domain, code, display FROM code_tables) k ON k.domain = 'TIPO_PRESTADOR' AND k.code = regexp_replace(h."TIPO_PRESTADOR", '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')
UNION ALL SELECT h.CHAVE_NOTA, 3 AS slot, h."FG_RECURSO_PROPRIO" AS raw, k.display AS label FROM silver_header h JOIN (SELECT DISTINCT domain, code, display FROM code_tables) k ON k.domain = 'FG_RECURSO_PROPRIO' AND k.code = regexp_replace(h."FG_RECURSO_PROPRIO", '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')
UNION ALL SELECT h.CHAVE_NOTA, 4 AS slot, h."TIPO_CONSULTA" AS raw, k.display AS label FROM silver_header h JOIN (SELECT DISTINCT domain, code, display FROM code_tables) k ON k.domain = 'TIPO_CONSULTA' AND k.code = regexp_replace(h."TIPO_CONSULTA", '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')
UNION ALL SELECT h.CHAVE_NOTA, 5 AS slot, h."CD_TECNICA_UTILIZADA" AS raw, k.display AS label FROM silver_header h JOIN (SELECT DISTINCT domain, code, display FROM code_tables) k ON k.domain = 'CD_TECNICA_UTILIZADA' AND k.code = regexp_replace(h."CD_TECNICA_UTILIZADA", '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')
UNION ALL SELECT h.CHAVE_NOTA, 6 AS slot, h."CD_CARATER_ATENDIMENTO" AS raw, k.display AS label FROM silver_header h JOIN (SELECT DISTINCT domain, code, display FROM code_tables) k ON k.domain = 'CD_CARATER_ATENDIMENTO' AND k.code = regexp_replace(h."CD_CARATER_ATENDIMENTO", '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')
UNION ALL SELECT h.CHAVE_NOTA, 7 AS slot, h."TIPO_ENCERRAMENTO" AS raw, k.display AS label FROM silver_header h JOIN (SELECT DISTINCT domain, code, display FROM code_tables) k ON k.domain = 'TIPO_ENCERRAMENTO' AND k.code = regexp_replace(h."TIPO_ENCERRAMENTO", '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')
UNION ALL SELECT h.CHAVE_NOTA, 8 AS slot, h."TIPO_TABELA" AS raw, k.display AS label FROM silver_header h JOIN (SELECT DISTINCT domain, code, display FROM code_tables) k ON k.domain = 'TIPO_TABELA' AND k.code = regexp_replace(h."TIPO_TABELA", '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')
UNION ALL SELECT h.CHAVE_NOTA, 9 AS slot, h."TIPO_INTERNACAO" AS raw, k.display AS label FROM silver_header h JOIN (SELECT DISTINCT domain, code, display FROM code_tables) k ON k.domain = 'TIPO_INTERNACAO' AND k.code = regexp_replace(h."TIPO_INTERNACAO", '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')
UNION ALL SELECT h.CHAVE_NOTA, 10 AS slot, h."TIPO_REGIME_INTERNACAO" AS raw, k.display AS label FROM silver_header h JOIN (SELECT DISTINCT domain, code, display FROM code_tables) k ON k.domain = 'TIPO_REGIME_INTERNACAO' AND k.code = regexp_replace(h."TIPO_REGIME_INTERNACAO", '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')
UNION ALL SELECT h.CHAVE_NOTA, 12 AS slot, h."TIPO_PACIENTE" AS raw, k.display AS label FROM silver_header h JOIN (SELECT DISTINCT domain, code, display FROM code_tables) k ON k.domain = 'TIPO_PACIENTE' AND k.code = regexp_replace(h."TIPO_PACIENTE", '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')
