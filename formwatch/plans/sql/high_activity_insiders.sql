-- Insiders with at least five trades in scope.
SELECT insider_name, count(DISTINCT company_name) AS num_companies, count(*) AS total_transactions,
       (CASE WHEN (count(confidence_score)) = 0 THEN NULL ELSE sign(sum(confidence_score)) * sign(count(confidence_score)) * CAST((2 * 100 * abs(sum(confidence_score)) + abs(count(confidence_score))) // (2 * abs(count(confidence_score))) AS DOUBLE) / 100 END) AS avg_confidence, max(filing_date) AS latest_transaction
FROM scope GROUP BY insider_name HAVING count(*) >= 5
