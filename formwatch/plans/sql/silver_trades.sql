-- Silver trades: typed rows that have both a cik and a company name.
SELECT cik, company_name, filing_date, insider_name, security_title, transaction_date, shares,
       price_per_share, transaction_code, acquired_disposed, shares_after_transaction, confidence_score
FROM typed_trades
WHERE cik IS NOT NULL AND company_name IS NOT NULL
