-- Headline metrics of every night of 2024 over the rows that had arrived by its run at 06:00 UTC.
WITH nights AS (SELECT CAST(range AS DATE) AS night FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY)),
m AS (
  SELECT night, count(t.cik) AS rows_known, count(DISTINCT company_name) AS companies, count(DISTINCT insider_name) AS insiders, sum(confidence_score) AS score
  FROM nights LEFT JOIN (SELECT * FROM typed_trades WHERE cik IS NOT NULL AND company_name IS NOT NULL AND confidence_score >= 50) t
    ON filing_date >= night - 365 AND ingest_time <= CAST(night AS TIMESTAMP) + INTERVAL 6 HOUR
  GROUP BY 1),
texts AS (
  SELECT CAST(night AS VARCHAR) AS metric_date, CAST(rows_known AS VARCHAR) AS t, CAST(companies AS VARCHAR) AS c, CAST(insiders AS VARCHAR) AS i,
         regexp_replace(regexp_replace(CAST(CAST(CASE WHEN rows_known > 0 THEN CAST((200 * score + rows_known) // (2 * rows_known) AS DOUBLE) / 100 END
           AS DECIMAL(38,2)) AS VARCHAR), '0+$', ''), '[.]$', '.0') AS a
  FROM m)
SELECT metric_date, 'Total Transactions' AS metric_name, t AS metric_value, 'production' AS environment FROM texts
UNION ALL SELECT metric_date, 'Total Companies', c, 'production' FROM texts
UNION ALL SELECT metric_date, 'Total Insiders', i, 'production' FROM texts
UNION ALL SELECT metric_date, 'Avg Confidence Score', a, 'production' FROM texts
