-- Per company: filing delay after the trade, late filings (more than two days) and their share.
SELECT company_name, count(*) AS trades,
       count(*) FILTER (WHERE filing_date - transaction_date > 2) AS late_trades,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST((20000 * count(*) FILTER (WHERE filing_date - transaction_date > 2) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS late_share,
       CAST(max(filing_date - transaction_date) AS INTEGER) AS max_delay_days,
       sign(sum(filing_date - transaction_date)) * CAST((200 * abs(sum(filing_date - transaction_date)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_delay_days,
       count(*) FILTER (WHERE filing_date - transaction_date < 0) AS filed_before_trade
FROM silver_trades WHERE filing_date IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY company_name
