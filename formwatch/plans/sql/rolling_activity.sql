-- Trailing seven-day counts per company and active day.
WITH d AS (
  SELECT company_name, filing_date,
         count(*) FILTER (WHERE acquired_disposed = 'A') AS b,
         count(*) FILTER (WHERE acquired_disposed = 'D') AS s, count(*) AS t
  FROM scope GROUP BY company_name, filing_date),
w AS (
  SELECT d1.company_name, d1.filing_date, sum(d2.b) AS buys_7d, sum(d2.s) AS sells_7d, sum(d2.t) AS total_7d
  FROM d d1 JOIN d d2 ON d1.company_name = d2.company_name
   AND d2.filing_date BETWEEN d1.filing_date - 6 AND d1.filing_date
  GROUP BY d1.company_name, d1.filing_date)
SELECT company_name, filing_date, CAST(buys_7d AS BIGINT) AS buys_7d, CAST(sells_7d AS BIGINT) AS sells_7d,
       CAST(total_7d AS BIGINT) AS total_7d, (CASE WHEN (CAST(total_7d AS BIGINT)) = 0 THEN NULL ELSE sign(CAST(buys_7d AS BIGINT) * 100) * sign(CAST(total_7d AS BIGINT)) * CAST((2 * 100 * abs(CAST(buys_7d AS BIGINT) * 100) + abs(CAST(total_7d AS BIGINT))) // (2 * abs(CAST(total_7d AS BIGINT))) AS DOUBLE) / 100 END) AS buy_share_7d
FROM w
