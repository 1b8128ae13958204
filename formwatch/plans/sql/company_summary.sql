-- Per company over the scope.
SELECT company_name, count(DISTINCT insider_name) AS num_insiders, count(*) AS total_transactions,
       count(*) FILTER (WHERE acquired_disposed = 'A') AS total_buys,
       count(*) FILTER (WHERE acquired_disposed = 'D') AS total_sells,
       (CASE WHEN (count(confidence_score)) = 0 THEN NULL ELSE sign(sum(confidence_score)) * sign(count(confidence_score)) * CAST((2 * 100 * abs(sum(confidence_score)) + abs(count(confidence_score))) // (2 * abs(count(confidence_score))) AS DOUBLE) / 100 END) AS avg_confidence, max(filing_date) AS latest_filing_date
FROM scope GROUP BY company_name
