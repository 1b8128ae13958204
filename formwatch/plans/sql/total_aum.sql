-- Total market value in billions as display text.
SELECT CASE WHEN sum(market_value) IS NULL THEN NULL ELSE
  '$' || regexp_replace(regexp_replace(CAST(CAST(round(sum(CAST(market_value AS DECIMAL(38,12))), -7) / 1000000000 AS DECIMAL(38,2)) AS VARCHAR), '0+$', ''), '[.]$', '.0') || 'B' END AS value
FROM silver_holdings
