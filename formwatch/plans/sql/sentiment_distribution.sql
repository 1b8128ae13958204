-- Label split of company-days.
SELECT sentiment, count, (CASE WHEN (total) = 0 THEN NULL ELSE sign(count * 100) * sign(total) * CAST((2 * 100 * abs(count * 100) + abs(total)) // (2 * abs(total)) AS DOUBLE) / 100 END) AS percentage FROM (
  SELECT sentiment, count(*) AS count, sum(count(*)) OVER () AS total
  FROM company_days WHERE sentiment IS NOT NULL GROUP BY sentiment)
