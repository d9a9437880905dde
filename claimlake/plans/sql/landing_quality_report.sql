SELECT 'null claim key' AS rule, count(*) FILTER (WHERE CHAVE_NOTA IS NULL) AS violations FROM claim_lines
UNION ALL SELECT 'null line number', count(*) FILTER (WHERE NR_SEQ_ITEM IS NULL) FROM claim_lines
UNION ALL SELECT 'unreadable load time', count(*) FILTER (WHERE (CASE WHEN regexp_full_match(DT_CARGA, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(DT_CARGA, '%Y-%m-%d %H:%M:%S') END) IS NULL) FROM claim_lines
UNION ALL SELECT 'null change time', count(*) FILTER (WHERE DT_ALTERACAO IS NULL) FROM claim_lines
UNION ALL SELECT 'repeated row', (SELECT count(*) FROM claim_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM claim_lines))
UNION ALL SELECT 'repeated line key', (SELECT count(*) FROM claim_lines WHERE CHAVE_NOTA IS NOT NULL AND NR_SEQ_ITEM IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT CHAVE_NOTA, NR_SEQ_ITEM FROM claim_lines WHERE CHAVE_NOTA IS NOT NULL AND NR_SEQ_ITEM IS NOT NULL))
UNION ALL SELECT 'null member card', count(*) FILTER (WHERE COD_BENEFICIARIO IS NULL) FROM claim_lines
UNION ALL SELECT 'missing service time', count(*) FILTER (WHERE DT_ATENDIMENTO IS NULL) FROM claim_lines
UNION ALL SELECT 'fractional service time', count(*) FILTER (WHERE epoch_us(DT_ATENDIMENTO) % 1000000 <> 0) FROM claim_lines
