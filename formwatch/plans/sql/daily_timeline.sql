-- Per filing day in the report range.
SELECT filing_date, count(*) FILTER (WHERE acquired_disposed = 'A') AS "Buys",
       count(*) FILTER (WHERE acquired_disposed = 'D') AS "Sells", count(*) AS "Total_Transactions"
FROM silver_trades WHERE filing_date BETWEEN DATE '2024-12-31' - 365 AND DATE '2024-12-31'
GROUP BY filing_date
