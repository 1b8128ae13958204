-- Four headline metrics of the scope as text.
WITH m AS (
  SELECT CAST(count(*) AS VARCHAR) AS t, CAST(count(DISTINCT company_name) AS VARCHAR) AS c,
         CAST(count(DISTINCT insider_name) AS VARCHAR) AS i, regexp_replace(regexp_replace(CAST(CAST((CASE WHEN (count(confidence_score)) = 0 THEN NULL ELSE sign(sum(confidence_score)) * sign(count(confidence_score)) * CAST((2 * 100 * abs(sum(confidence_score)) + abs(count(confidence_score))) // (2 * abs(count(confidence_score))) AS DOUBLE) / 100 END) AS DECIMAL(38,2)) AS VARCHAR), '0+$', ''), '[.]$', '.0') AS a
  FROM scope)
SELECT '2024-12-31' AS metric_date, 'Total Transactions' AS metric_name, t AS metric_value, 'production' AS environment FROM m
UNION ALL SELECT '2024-12-31', 'Total Companies', c, 'production' FROM m
UNION ALL SELECT '2024-12-31', 'Total Insiders', i, 'production' FROM m
UNION ALL SELECT '2024-12-31', 'Avg Confidence Score', a, 'production' FROM m
