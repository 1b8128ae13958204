-- Fifty largest (company, label) groups of company-days.
SELECT company_name AS "Company", count(*) AS "Total_Signals",
       count(*) FILTER (WHERE sentiment = 'BULLISH') AS "Bullish_Count",
       count(*) FILTER (WHERE sentiment = 'NEUTRAL') AS "Neutral_Count",
       count(*) FILTER (WHERE sentiment = 'BEARISH') AS "Bearish_Count",
       sentiment AS "Current_Sentiment", (CASE WHEN count(avg_confidence) = 0 THEN NULL ELSE sign(sum(CAST(round(avg_confidence * 1e12) AS HUGEINT))) * CAST((2 * 100 * abs(sum(CAST(round(avg_confidence * 1e12) AS HUGEINT))) + (count(avg_confidence) * CAST(1000000000000 AS HUGEINT))) // (2 * (count(avg_confidence) * CAST(1000000000000 AS HUGEINT))) AS DOUBLE) / 100 END) AS "Avg_Conviction"
FROM company_days WHERE avg_confidence IS NOT NULL
GROUP BY company_name, sentiment ORDER BY 2 DESC, 1 ASC NULLS LAST, 6 ASC NULLS LAST LIMIT 50
