-- Bullish company-days.
SELECT count(*) FILTER (WHERE sentiment = 'BULLISH') AS value FROM company_days
