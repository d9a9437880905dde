SELECT DISTINCT v.column_name, v.raw, coalesce(c.display, '') AS label FROM (SELECT 'FG_RECEM_NATO' AS column_name, 'FG_RECEM_NATO' AS domain, CAST("FG_RECEM_NATO" AS VARCHAR) AS raw, upper(regexp_replace(CAST("FG_RECEM_NATO" AS VARCHAR), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')) AS code FROM silver_header
UNION ALL SELECT 'TIPO_PRESTADOR' AS column_name, 'TIPO_PRESTADOR' AS domain, CAST("TIPO_PRESTADOR" AS VARCHAR) AS raw, regexp_replace(CAST("TIPO_PRESTADOR" AS VARCHAR), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS code FROM silver_header
UNION ALL SELECT 'TIPO_CONSULTA' AS column_name, 'TIPO_CONSULTA' AS domain, CAST("TIPO_CONSULTA" AS VARCHAR) AS raw, regexp_replace(CAST("TIPO_CONSULTA" AS VARCHAR), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS code FROM silver_header
UNION ALL SELECT 'TIPO_ACIDENTE' AS column_name, 'TIPO_ACIDENTE' AS domain, CAST("TIPO_ACIDENTE" AS VARCHAR) AS raw, regexp_replace(CAST("TIPO_ACIDENTE" AS VARCHAR), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS code FROM silver_header
UNION ALL SELECT 'TIPO_PACIENTE' AS column_name, 'TIPO_PACIENTE' AS domain, CAST("TIPO_PACIENTE" AS VARCHAR) AS raw, regexp_replace(CAST("TIPO_PACIENTE" AS VARCHAR), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS code FROM silver_header
UNION ALL SELECT 'CD_TECNICA_UTILIZADA' AS column_name, 'CD_TECNICA_UTILIZADA' AS domain, CAST("CD_TECNICA_UTILIZADA" AS VARCHAR) AS raw, regexp_replace(CAST("CD_TECNICA_UTILIZADA" AS VARCHAR), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS code FROM silver_header
UNION ALL SELECT 'CD_CARATER_ATENDIMENTO' AS column_name, 'CD_CARATER_ATENDIMENTO' AS domain, CAST("CD_CARATER_ATENDIMENTO" AS VARCHAR) AS raw, regexp_replace(CAST("CD_CARATER_ATENDIMENTO" AS VARCHAR), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS code FROM silver_header
UNION ALL SELECT 'TIPO_ENCERRAMENTO' AS column_name, 'TIPO_ENCERRAMENTO' AS domain, CAST("TIPO_ENCERRAMENTO" AS VARCHAR) AS raw, regexp_replace(CAST("TIPO_ENCERRAMENTO" AS VARCHAR), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS code FROM silver_header
UNION ALL SELECT 'TIPO_INTERNACAO' AS column_name, 'TIPO_INTERNACAO' AS domain, CAST("TIPO_INTERNACAO" AS VARCHAR) AS raw, regexp_replace(CAST("TIPO_INTERNACAO" AS VARCHAR), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS code FROM silver_header
UNION ALL SELECT 'TIPO_REGIME_INTERNACAO' AS column_name, 'TIPO_REGIME_INTERNACAO' AS domain, CAST("TIPO_REGIME_INTERNACAO" AS VARCHAR) AS raw, regexp_replace(CAST("TIPO_REGIME_INTERNACAO" AS VARCHAR), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS code FROM silver_header
UNION ALL SELECT 'TIPO_PARTICIPACAO' AS column_name, 'TIPO_PARTICIPACAO' AS domain, CAST("TIPO_PARTICIPACAO" AS VARCHAR) AS raw, regexp_replace(CAST("TIPO_PARTICIPACAO" AS VARCHAR), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS code FROM silver_header
UNION ALL SELECT 'FG_RECURSO_PROPRIO' AS column_name, 'FG_RECURSO_PROPRIO' AS domain, CAST("FG_RECURSO_PROPRIO" AS VARCHAR) AS raw, regexp_replace(CAST("FG_RECURSO_PROPRIO" AS VARCHAR), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS code FROM silver_header
UNION ALL SELECT 'TIPO_TABELA' AS column_name, 'TIPO_TABELA' AS domain, CAST("TIPO_TABELA" AS VARCHAR) AS raw, regexp_replace(CAST("TIPO_TABELA" AS VARCHAR), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS code FROM silver_header
UNION ALL SELECT 'CD_CBO_PROFISSIONAL_EXECUTANTE' AS column_name, 'CD_CBO_PROFISSIONAL' AS domain, CAST("CD_CBO_PROFISSIONAL_EXECUTANTE" AS VARCHAR) AS raw, regexp_replace(CAST("CD_CBO_PROFISSIONAL_EXECUTANTE" AS VARCHAR), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS code FROM silver_header
UNION ALL SELECT 'CD_CBO_PROFISSIONAL_SOLICITANTE' AS column_name, 'CD_CBO_PROFISSIONAL' AS domain, CAST("CD_CBO_PROFISSIONAL_SOLICITANTE" AS VARCHAR) AS raw, regexp_replace(CAST("CD_CBO_PROFISSIONAL_SOLICITANTE" AS VARCHAR), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS code FROM silver_header
UNION ALL SELECT 'SG_CONSELHO_PROFISSIONAL_EXECUTANTE' AS column_name, 'SG_CONSELHO_PROFISSIONAL_EXECUTANTE' AS domain, CAST("SG_CONSELHO_PROFISSIONAL_EXECUTANTE" AS VARCHAR) AS raw, CAST("SG_CONSELHO_PROFISSIONAL_EXECUTANTE" AS VARCHAR) AS code FROM silver_header
UNION ALL SELECT 'SG_CONSELHO_PROFISSIONAL_SOLICITANTE' AS column_name, 'SG_CONSELHO_PROFISSIONAL_EXECUTANTE' AS domain, CAST("SG_CONSELHO_PROFISSIONAL_SOLICITANTE" AS VARCHAR) AS raw, CAST("SG_CONSELHO_PROFISSIONAL_SOLICITANTE" AS VARCHAR) AS code FROM silver_header
UNION ALL SELECT 'TIPO_ATENDIMENTO' AS column_name, 'TIPO_ATENDIMENTO' AS domain, CAST("TIPO_ATENDIMENTO" AS VARCHAR) AS raw, CAST("TIPO_ATENDIMENTO" AS VARCHAR) AS code FROM silver_item) v LEFT JOIN (SELECT DISTINCT domain, code, display FROM code_tables) c ON c.domain = v.domain AND c.code = v.code WHERE v.raw IS NOT NULL
