-- Rows of every stored report, and rows that the viewer's filters leave for it.
WITH strong AS (SELECT * FROM silver_holdings WHERE conviction_score >= 50)
SELECT 'top_institutions' AS report, (SELECT count(*) FROM strong) AS filtered_rows,
       (SELECT least(15, count(*)) FROM (SELECT DISTINCT company_name FROM strong WHERE market_value IS NOT NULL)) AS row_count
UNION ALL SELECT 'top_positions', (SELECT count(*) FROM strong), (SELECT least(50, count(*)) FROM strong WHERE market_value IS NOT NULL)
UNION ALL SELECT 'institution_count', NULL, (SELECT count(*) FROM institution_count)
UNION ALL SELECT 'total_aum', NULL, (SELECT count(*) FROM total_aum)
UNION ALL SELECT 'average_conviction', NULL, (SELECT count(*) FROM average_conviction)
UNION ALL SELECT 'transaction_count', NULL, (SELECT count(*) FROM transaction_count)
UNION ALL SELECT 'bullish_count', NULL, (SELECT count(*) FROM bullish_count)
UNION ALL SELECT 'neutral_share', NULL, (SELECT count(*) FROM neutral_share)
UNION ALL SELECT 'top_company_activity', (SELECT count(*) FROM silver_trades WHERE filing_date BETWEEN DATE '2024-12-31' - 365 AND DATE '2024-12-31'), (SELECT count(*) FROM top_company_activity)
UNION ALL SELECT 'daily_timeline', (SELECT count(*) FROM silver_trades WHERE filing_date BETWEEN DATE '2024-12-31' - 365 AND DATE '2024-12-31'), (SELECT count(*) FROM daily_timeline)
UNION ALL SELECT 'security_distribution', (SELECT count(*) FROM silver_trades), (SELECT count(*) FROM security_distribution)
UNION ALL SELECT 'sentiment_distribution', NULL, (SELECT count(*) FROM sentiment_distribution)
UNION ALL SELECT 'recent_transactions', NULL, (SELECT count(*) FROM recent_transactions)
UNION ALL SELECT 'company_sentiment', NULL, (SELECT count(*) FROM company_sentiment)
UNION ALL SELECT 'security_options', NULL, (SELECT count(*) FROM security_options)
UNION ALL SELECT 'company_options', NULL, (SELECT count(*) FROM company_options)
UNION ALL SELECT 'sentiment_options', NULL, (SELECT count(*) FROM sentiment_options)
UNION ALL SELECT 'score_histogram', NULL, (SELECT count(*) FROM score_histogram)
UNION ALL SELECT 'buy_sell_ratio', NULL, (SELECT count(*) FROM buy_sell_ratio)
UNION ALL SELECT 'monthly_trend', NULL, (SELECT count(*) FROM monthly_trend)
UNION ALL SELECT 'last_update', NULL, (SELECT count(*) FROM last_update)
UNION ALL SELECT 'data_freshness', NULL, (SELECT count(*) FROM data_freshness)
UNION ALL SELECT 'layer_record_counts', NULL, (SELECT count(*) FROM layer_record_counts)
