-- Per calendar month of filing.
SELECT CAST(date_trunc('month', filing_date) AS TIMESTAMP) AS "Month", count(*) AS "Total_Transactions",
       count(*) FILTER (WHERE acquired_disposed = 'A') AS "Buys", count(*) FILTER (WHERE acquired_disposed = 'D') AS "Sells",
       (CASE WHEN (count(confidence_score)) = 0 THEN NULL ELSE sign(sum(confidence_score)) * sign(count(confidence_score)) * CAST((2 * 100 * abs(sum(confidence_score)) + abs(count(confidence_score))) // (2 * abs(count(confidence_score))) AS DOUBLE) / 100 END) AS "Avg_Conviction"
FROM silver_trades WHERE filing_date IS NOT NULL GROUP BY 1
