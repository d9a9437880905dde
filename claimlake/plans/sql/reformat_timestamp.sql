SELECT raw, CASE WHEN (regexp_matches(raw, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$') AND try_strptime(raw, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NOT NULL) THEN strftime(try_strptime(raw, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']), '%d-%m-%Y %H:%M:%S') END AS servicedDate, (regexp_matches(raw, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$') AND try_strptime(raw, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NOT NULL) AS readable, (regexp_matches(raw, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$') AND try_strptime(raw, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NOT NULL) AND NOT contains(raw, '.') AS whole_seconds FROM (SELECT DISTINCT DT_ATENDIMENTO AS raw FROM silver_item WHERE DT_ATENDIMENTO IS NOT NULL)
