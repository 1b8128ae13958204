-- Earlier rows with NULL new columns, plus later rows carrying them.
WITH cleaned AS (SELECT * FROM typed_trades WHERE cik IS NOT NULL AND company_name IS NOT NULL)
SELECT cik, company_name, filing_date, insider_name, security_title, transaction_date, shares, price_per_share, transaction_code, acquired_disposed, shares_after_transaction, confidence_score, CAST(NULL AS VARCHAR) AS source_file, CAST(NULL AS TIMESTAMP) AS ingest_time FROM cleaned WHERE ingest_time <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
UNION ALL
SELECT cik, company_name, filing_date, insider_name, security_title, transaction_date, shares, price_per_share, transaction_code, acquired_disposed, shares_after_transaction, confidence_score, source_file, CAST(ingest_time AS TIMESTAMP) FROM cleaned WHERE ingest_time > TIMESTAMPTZ '2024-07-01 00:00:00+00'
