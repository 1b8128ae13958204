-- Traded company names that no holding names exactly.
SELECT company_name FROM silver_trades EXCEPT SELECT issuer_name FROM silver_holdings
