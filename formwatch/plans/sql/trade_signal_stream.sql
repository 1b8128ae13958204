-- Trade signals once the whole input streamed in.
SELECT company_name, insider_name, security_title, filing_date AS signal_date, transaction_date,
       CASE WHEN acquired_disposed = 'A' THEN 'BUY' WHEN acquired_disposed = 'D' THEN 'SELL' END AS signal_type,
       shares, price_per_share, CAST(round(CAST(shares AS DECIMAL(18,0)) * CAST(price_per_share AS DECIMAL(38,12)), 2) AS DOUBLE) AS transaction_value, confidence_score,
       CASE WHEN confidence_score >= 80 THEN 'STRONG' WHEN confidence_score >= 60 THEN 'MODERATE' ELSE 'WEAK' END AS signal_strength
FROM scope
