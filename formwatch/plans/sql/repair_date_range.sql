-- March 2024 rebuilt from all rows; the rest of the earlier table kept.
WITH cleaned AS (SELECT * FROM typed_trades WHERE cik IS NOT NULL AND company_name IS NOT NULL)
SELECT cik, company_name, filing_date, insider_name, security_title, transaction_date, shares, price_per_share, transaction_code, acquired_disposed, shares_after_transaction, confidence_score FROM cleaned WHERE ingest_time <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND (filing_date IS NULL OR filing_date NOT BETWEEN DATE '2024-03-01' AND DATE '2024-03-31')
UNION ALL
SELECT cik, company_name, filing_date, insider_name, security_title, transaction_date, shares, price_per_share, transaction_code, acquired_disposed, shares_after_transaction, confidence_score FROM cleaned WHERE filing_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
