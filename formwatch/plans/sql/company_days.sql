-- Per company and filing day of the scope: side counts, buy share and mean confidence.
SELECT company_name, filing_date, buy_count, sell_count, total_transactions,
       CASE WHEN total_transactions = 0 THEN NULL
            ELSE CAST((20000 * buy_count + total_transactions) // (2 * total_transactions) AS DOUBLE) / 100 END AS buy_percentage,
       CASE WHEN n = 0 THEN NULL
            ELSE sign(s) * CAST((200 * abs(s) + n) // (2 * n) AS DOUBLE) / 100 END AS avg_confidence,
       CASE WHEN buy_count > sell_count THEN 'BULLISH' WHEN buy_count < sell_count THEN 'BEARISH' ELSE 'NEUTRAL' END AS sentiment
FROM (
  SELECT company_name, filing_date,
         count(*) FILTER (WHERE acquired_disposed = 'A') AS buy_count,
         count(*) FILTER (WHERE acquired_disposed = 'D') AS sell_count,
         count(*) AS total_transactions,
         sum(confidence_score) AS s, count(confidence_score) AS n
  FROM scope GROUP BY company_name, filing_date
)
