-- Mean conviction to one place.
SELECT (CASE WHEN (count(conviction_score)) = 0 THEN NULL ELSE sign(sum(conviction_score)) * sign(count(conviction_score)) * CAST((2 * 10 * abs(sum(conviction_score)) + abs(count(conviction_score))) // (2 * abs(count(conviction_score))) AS DOUBLE) / 10 END) AS value FROM silver_holdings
