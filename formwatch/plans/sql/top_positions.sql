-- Fifty largest single positions.
SELECT issuer_name AS "Stock", CAST(round(CAST(market_value AS DECIMAL(38,12)), -4) / 1000000 AS DOUBLE) AS "Position_M",
       conviction_score AS "Conviction", company_name AS "Institution", filing_date AS "Latest_Update"
FROM silver_holdings WHERE market_value IS NOT NULL AND conviction_score IS NOT NULL
ORDER BY market_value DESC, issuer_name ASC NULLS LAST, company_name ASC NULLS LAST, filing_date ASC NULLS LAST,
         conviction_score ASC NULLS LAST LIMIT 50
