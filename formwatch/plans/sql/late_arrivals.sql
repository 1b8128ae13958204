-- Per filing month: rows, rows loaded more than 30 days after filing, longest delay.
SELECT CAST(date_trunc('month', filing_date) AS DATE) AS filing_month, count(*) AS rows,
       count(*) FILTER (WHERE CAST(ingest_time AS DATE) - filing_date > 30) AS late_rows,
       CAST(max(CAST(ingest_time AS DATE) - filing_date) AS INTEGER) AS max_delay_days
FROM typed_trades WHERE cik IS NOT NULL AND company_name IS NOT NULL AND filing_date IS NOT NULL
GROUP BY 1
