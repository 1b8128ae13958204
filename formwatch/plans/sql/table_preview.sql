-- First ten silver rows, newest filing first.
SELECT * FROM silver_trades ORDER BY filing_date DESC NULLS LAST, cik ASC NULLS FIRST, company_name ASC NULLS FIRST, insider_name ASC NULLS FIRST, security_title ASC NULLS FIRST, transaction_date ASC NULLS FIRST, shares ASC NULLS FIRST, price_per_share ASC NULLS FIRST, transaction_code ASC NULLS FIRST, acquired_disposed ASC NULLS FIRST, shares_after_transaction ASC NULLS FIRST, confidence_score ASC NULLS FIRST LIMIT 10
