-- The insider bookmark advanced past the rows that arrived after it.
WITH m AS (
  SELECT max(last_processed_timestamp) AS ts,
         arg_max_null(last_processed_date, last_processed_timestamp) AS d
  FROM load_marks WHERE source_table = 'bronze.insider_filings' AND target_table = 'silver.fact_insider_transactions'),
b AS (
  SELECT max(t.ingest_time) AS mx, count(*) FILTER (WHERE t.cik IS NOT NULL AND t.company_name IS NOT NULL) AS n
  FROM typed_trades t, m WHERE m.ts IS NULL OR t.ingest_time > m.ts)
SELECT 'bronze.insider_filings' AS source_table, 'silver.fact_insider_transactions' AS target_table,
       CASE WHEN b.mx IS NOT NULL AND (m.ts IS NULL OR b.mx > m.ts) THEN CAST(b.mx AS DATE) ELSE m.d END AS last_processed_date,
       CAST(CASE WHEN b.mx IS NOT NULL AND (m.ts IS NULL OR b.mx > m.ts) THEN b.mx ELSE m.ts END AS TIMESTAMP) AS last_processed_timestamp,
       b.n AS row_count, TIMESTAMP '2025-01-01 06:00:00' AS updated_at
FROM m, b
