-- Ten companies with most buys plus sells in the report range.
SELECT company_name AS "Company", count(*) FILTER (WHERE acquired_disposed = 'A') AS "Buys",
       count(*) FILTER (WHERE acquired_disposed = 'D') AS "Sells"
FROM silver_trades WHERE filing_date BETWEEN DATE '2024-12-31' - 365 AND DATE '2024-12-31'
GROUP BY company_name ORDER BY "Buys" + "Sells" DESC, "Company" ASC LIMIT 10
