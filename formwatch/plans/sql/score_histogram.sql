-- Confidence bands.
SELECT band AS "Confidence_Range", cnt AS "Count", (CASE WHEN (total) = 0 THEN NULL ELSE sign(cnt * 100) * sign(total) * CAST((2 * 100 * abs(cnt * 100) + abs(total)) // (2 * abs(total)) AS DOUBLE) / 100 END) AS "Percentage" FROM (
  SELECT CASE WHEN confidence_score >= 80 THEN '80-100 (Strong)' WHEN confidence_score >= 60 THEN '60-79 (Moderate)'
              WHEN confidence_score >= 40 THEN '40-59 (Weak)' ELSE '0-39 (Very Weak)' END AS band,
         count(*) AS cnt, sum(count(*)) OVER () AS total
  FROM silver_trades WHERE confidence_score IS NOT NULL GROUP BY 1)
