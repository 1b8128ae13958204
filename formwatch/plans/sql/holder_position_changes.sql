-- Each reported quarter of a holder against the previous one that it reported.
WITH quarters AS (
  SELECT cik, quarter_date, lag(quarter_date) OVER (PARTITION BY cik ORDER BY quarter_date) AS previous_quarter
  FROM (SELECT DISTINCT cik, quarter_date FROM resolved_positions WHERE cusip IS NOT NULL AND quarter_date IS NOT NULL)),
now AS (SELECT q.*, s.issuer, s.shares, s.market_value, TRUE AS held FROM quarters q JOIN stock_positions s USING (cik, quarter_date)
        WHERE previous_quarter IS NOT NULL),
before AS (SELECT q.*, s.issuer, s.shares, s.market_value, TRUE AS held FROM quarters q
           JOIN stock_positions s ON s.cik = q.cik AND s.quarter_date = q.previous_quarter)
SELECT cik, quarter_date, issuer, previous_quarter,
       CAST(CASE WHEN before.held THEN before.shares ELSE 0 END AS DECIMAL(38,0)) AS previous_shares,
       CAST(CASE WHEN now.held THEN now.shares ELSE 0 END AS DECIMAL(38,0)) AS shares,
       CASE WHEN before.held THEN before.market_value ELSE 0 END AS previous_market_value,
       CASE WHEN now.held THEN now.market_value ELSE 0 END AS market_value,
       CASE WHEN before.held IS NULL THEN 'NEW' WHEN now.held IS NULL THEN 'CLOSED'
            WHEN now.shares > before.shares THEN 'INCREASED' WHEN now.shares < before.shares THEN 'DECREASED'
            WHEN now.shares = before.shares THEN 'UNCHANGED' END AS change
FROM now FULL JOIN before USING (cik, quarter_date, issuer, previous_quarter)
