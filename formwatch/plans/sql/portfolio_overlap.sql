-- Every pair of holders with a common issuer; for each holder the pair with the greatest overlap.
WITH weights AS (
  SELECT quarter_date, issuer, cik, market_value / sum(market_value) OVER (PARTITION BY cik, quarter_date) AS weight
  FROM stock_positions WHERE market_value > 0),
pairs AS (
  SELECT quarter_date, a.cik, b.cik AS nearest_cik, round(sum(least(a.weight, b.weight)), 6) AS overlap, count(*) AS shared_issuers
  FROM weights a JOIN weights b USING (quarter_date, issuer) WHERE a.cik <> b.cik GROUP BY ALL)
SELECT quarter_date, cik, nearest_cik, overlap, shared_issuers FROM pairs WHERE overlap > 0
QUALIFY row_number() OVER (PARTITION BY quarter_date, cik ORDER BY overlap DESC, nearest_cik) = 1
