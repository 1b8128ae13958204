-- Per company and security title over the scope.
SELECT company_name, security_title, count(*) AS transaction_count,
       (CASE WHEN (count(confidence_score)) = 0 THEN NULL ELSE sign(sum(confidence_score)) * sign(count(confidence_score)) * CAST((2 * 100 * abs(sum(confidence_score)) + abs(count(confidence_score))) // (2 * abs(count(confidence_score))) AS DOUBLE) / 100 END) AS avg_conviction_score,
       CAST(max(confidence_score) AS DOUBLE) AS max_conviction_score,
       CAST(min(confidence_score) AS DOUBLE) AS min_conviction_score,
       max(filing_date) AS latest_date,
       (CASE WHEN (max(confidence_score)) = 0 THEN NULL ELSE sign((max(confidence_score) - min(confidence_score)) * 100) * sign(max(confidence_score)) * CAST((2 * 100 * abs((max(confidence_score) - min(confidence_score)) * 100) + abs(max(confidence_score))) // (2 * abs(max(confidence_score))) AS DOUBLE) / 100 END) AS conviction_volatility
FROM scope GROUP BY company_name, security_title
