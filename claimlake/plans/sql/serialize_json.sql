SELECT CHAVE_NOTA, CAST(json_object('key', CHAVE_NOTA, 'diagnosis', CD_CID, 'guide', json_object('valueString', NR_GUIATISSPRESTADOR), 'codes', json_array(TIPO_PRESTADOR, TIPO_CONSULTA)) AS VARCHAR) AS json FROM silver_header
