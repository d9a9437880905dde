WITH b AS (SELECT CHAVE_NOTA, count(DISTINCT NR_SEQ_ITEM) AS n FROM bronze_lines WHERE CHAVE_NOTA IS NOT NULL AND NR_SEQ_ITEM IS NOT NULL GROUP BY CHAVE_NOTA),
i AS (SELECT CHAVE_NOTA, count(DISTINCT NR_SEQ_ITEM) AS n FROM silver_item WHERE CHAVE_NOTA IS NOT NULL GROUP BY CHAVE_NOTA),
h AS (SELECT DISTINCT CHAVE_NOTA FROM silver_header WHERE CHAVE_NOTA IS NOT NULL),
k AS (SELECT CHAVE_NOTA FROM b UNION SELECT CHAVE_NOTA FROM i UNION SELECT CHAVE_NOTA FROM h)
SELECT k.CHAVE_NOTA, coalesce(b.n, 0) AS bronze_lines, coalesce(i.n, 0) AS silver_items, h.CHAVE_NOTA IS NOT NULL AS has_header FROM k LEFT JOIN b USING (CHAVE_NOTA) LEFT JOIN i USING (CHAVE_NOTA) LEFT JOIN h USING (CHAVE_NOTA) WHERE coalesce(b.n, 0) <> coalesce(i.n, 0) OR h.CHAVE_NOTA IS NULL
