SELECT domain, code, count(*) AS row_count, count(DISTINCT display) AS distinct_labels, bool_or(regexp_replace(display, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') <> display OR regexp_replace(code, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') <> code) AS padded FROM code_tables GROUP BY domain, code HAVING count(*) > 1 OR count(DISTINCT display) > 1 OR bool_or(regexp_replace(display, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') <> display OR regexp_replace(code, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') <> code)
