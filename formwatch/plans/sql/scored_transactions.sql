-- Every scope row with its value and strength band.
SELECT company_name, insider_name, filing_date, transaction_date, acquired_disposed, shares, price_per_share,
       CAST(round(CAST(shares AS DECIMAL(18,0)) * CAST(price_per_share AS DECIMAL(38,12)), 2) AS DOUBLE) AS transaction_value, confidence_score,
       CASE WHEN confidence_score >= 80 THEN 'STRONG' WHEN confidence_score >= 60 THEN 'MODERATE' ELSE 'WEAK' END AS signal_strength
FROM scope
