-- Neutral company-days and their share.
SELECT count(*) AS total_signals, CAST(sum(CASE WHEN sentiment = 'NEUTRAL' THEN 1 ELSE 0 END) AS BIGINT) AS neutral_signals,
       (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(sum(CASE WHEN sentiment = 'NEUTRAL' THEN 1 ELSE 0 END) * 100) * sign(count(*)) * CAST((2 * 100 * abs(sum(CASE WHEN sentiment = 'NEUTRAL' THEN 1 ELSE 0 END) * 100) + abs(count(*))) // (2 * abs(count(*))) AS DOUBLE) / 100 END) AS neutral_percentage
FROM company_days
