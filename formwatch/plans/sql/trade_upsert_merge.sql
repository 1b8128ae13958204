-- Rows loaded after the cut replace earlier rows with the same business key.
WITH cleaned AS (SELECT * FROM typed_trades WHERE cik IS NOT NULL AND company_name IS NOT NULL),
target AS (SELECT cik, company_name, filing_date, insider_name, security_title, transaction_date, shares, price_per_share, transaction_code, acquired_disposed, shares_after_transaction, confidence_score FROM cleaned WHERE ingest_time <= TIMESTAMPTZ '2024-07-01 00:00:00+00'),
reduced AS (
  SELECT cik, company_name, filing_date, insider_name, security_title, transaction_date, shares, price_per_share, transaction_code, acquired_disposed, shares_after_transaction, confidence_score FROM (
    SELECT *, row_number() OVER (PARTITION BY cik, insider_name, security_title, transaction_date, transaction_code, acquired_disposed ORDER BY ingest_time DESC, cik DESC NULLS LAST, company_name DESC NULLS LAST, filing_date DESC NULLS LAST, insider_name DESC NULLS LAST, security_title DESC NULLS LAST, transaction_date DESC NULLS LAST, shares DESC NULLS LAST, price_per_share DESC NULLS LAST, transaction_code DESC NULLS LAST, acquired_disposed DESC NULLS LAST, shares_after_transaction DESC NULLS LAST, confidence_score DESC NULLS LAST) AS rn
    FROM cleaned WHERE ingest_time > TIMESTAMPTZ '2024-07-01 00:00:00+00') WHERE rn = 1)
SELECT * FROM target t WHERE NOT EXISTS (
  SELECT 1 FROM reduced r WHERE r.cik IS NOT DISTINCT FROM t.cik AND r.insider_name IS NOT DISTINCT FROM t.insider_name AND r.security_title IS NOT DISTINCT FROM t.security_title AND r.transaction_date IS NOT DISTINCT FROM t.transaction_date AND r.transaction_code IS NOT DISTINCT FROM t.transaction_code AND r.acquired_disposed IS NOT DISTINCT FROM t.acquired_disposed)
UNION ALL SELECT * FROM reduced
