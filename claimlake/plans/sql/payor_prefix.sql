SELECT CHAVE_NOTA, COD_BENEFICIARIO, coalesce(substr(COD_BENEFICIARIO, 1, 4), '') AS payor FROM silver_header
