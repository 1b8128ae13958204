-- Fifteen largest holders by summed market value, in millions.
SELECT company_name AS "Institution",
       CAST(round(sum(CAST(market_value AS DECIMAL(38,12))), -5) / 1000000 AS DOUBLE) AS "Portfolio_Value_M"
FROM silver_holdings WHERE market_value IS NOT NULL
GROUP BY company_name ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 15
