-- Hundred latest confident trades as signals.
SELECT filing_date AS "Date", company_name AS "Company", insider_name AS "Insider",
       CASE WHEN acquired_disposed = 'A' THEN 'BUY' ELSE 'SELL' END AS "Signal",
       shares AS "Shares", price_per_share AS "Price", CAST(round(CAST(shares AS DECIMAL(18,0)) * CAST(price_per_share AS DECIMAL(38,12)), 2) AS DOUBLE) AS "Value",
       confidence_score AS "Confidence"
FROM silver_trades WHERE confidence_score >= 50
ORDER BY filing_date DESC NULLS LAST, confidence_score DESC, company_name ASC NULLS LAST, insider_name ASC NULLS LAST,
         shares ASC NULLS LAST, price_per_share ASC NULLS LAST LIMIT 100
