-- New bookmarks from rows that arrived after each pair's current mark.
WITH cur AS (
  SELECT source_table, target_table,
         arg_max_null(last_processed_date, (updated_at, last_processed_timestamp)) AS d,
         arg_max_null(last_processed_timestamp, (updated_at, last_processed_timestamp)) AS ts,
         arg_max_null(row_count, (updated_at, last_processed_timestamp)) AS rc,
         max(updated_at) AS upd
  FROM load_marks GROUP BY source_table, target_table),
feeds AS (
  SELECT 'bronze.insider_filings' AS source_table, ingest_time FROM insider_filings
  UNION ALL SELECT 'bronze.holding_reports', ingest_time FROM holding_reports),
fresh AS (
  SELECT c.source_table, c.target_table, count(*) AS n, max(f.ingest_time) AS mx
  FROM cur c JOIN feeds f ON f.source_table = c.source_table AND (c.ts IS NULL OR f.ingest_time > c.ts)
  GROUP BY c.source_table, c.target_table)
SELECT c.source_table, c.target_table,
       CASE WHEN fed AND n IS NOT NULL THEN CAST(greatest(c.ts, mx) AS DATE) ELSE d END AS last_processed_date,
       CAST(CASE WHEN fed AND n IS NOT NULL THEN greatest(c.ts, mx) ELSE c.ts END AS TIMESTAMP) AS last_processed_timestamp,
       CAST(CASE WHEN fed THEN coalesce(n, 0) ELSE rc END AS BIGINT) AS row_count,
       CASE WHEN fed THEN TIMESTAMP '2025-01-01 06:00:00' ELSE CAST(upd AS TIMESTAMP) END AS updated_at
FROM (SELECT *, source_table IN ('bronze.insider_filings', 'bronze.holding_reports') AS fed FROM cur) c
LEFT JOIN fresh USING (source_table, target_table)
