-- Companies with more than five buys and sells.
SELECT company_name AS "Company", b AS "Total_Buys", s AS "Total_Sells", (CASE WHEN (b + s) = 0 THEN NULL ELSE sign(b * 100) * sign(b + s) * CAST((2 * 100 * abs(b * 100) + abs(b + s)) // (2 * abs(b + s)) AS DOUBLE) / 100 END) AS "Buy_Percentage"
FROM (SELECT company_name, count(*) FILTER (WHERE acquired_disposed = 'A') AS b,
             count(*) FILTER (WHERE acquired_disposed = 'D') AS s FROM silver_trades GROUP BY company_name)
WHERE b + s > 5
