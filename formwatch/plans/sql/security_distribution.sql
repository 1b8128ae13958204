-- Eight most traded titles.
SELECT security_title, count(*) AS count FROM silver_trades WHERE security_title IS NOT NULL
GROUP BY security_title ORDER BY 2 DESC, 1 ASC LIMIT 8
