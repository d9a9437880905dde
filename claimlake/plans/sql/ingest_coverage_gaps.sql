WITH w AS (SELECT mode, queryStartDate AS s, queryEndDate AS e FROM ingest_log WHERE mode IN ('incremental', 'backfill') AND outcome IN ('ok', 'empty') AND queryStartDate < queryEndDate),
r AS (SELECT mode, s, e, max(e) OVER (PARTITION BY mode ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM w)
SELECT mode, reach AS gap_start, s AS gap_end FROM r WHERE reach < s
