-- Change in value of each position, split into price and trading effects and summed per holder.
WITH parts AS (
  SELECT *, coalesce(previous_market_value, 0) AS v0, coalesce(market_value, 0) AS v1, change IN ('NEW', 'CLOSED') AS traded,
         previous_shares IS NULL OR shares IS NULL OR previous_market_value IS NULL OR market_value IS NULL OR shares = 0 AS unpriced
  FROM (SELECT * REPLACE (coalesce(change, '') AS change) FROM holder_position_changes))
SELECT cik, quarter_date, previous_quarter, round(sum(v0), 2) AS opening_value,
       round(sum(CASE WHEN traded OR unpriced THEN 0 ELSE CAST(previous_shares AS DOUBLE) * market_value / CAST(shares AS DOUBLE) - v0 END), 2) AS price_effect,
       round(sum(CASE WHEN traded THEN v1 - v0 WHEN unpriced THEN 0
                      ELSE CAST(shares - previous_shares AS DOUBLE) * market_value / CAST(shares AS DOUBLE) END), 2) AS trading_effect,
       round(sum(CASE WHEN unpriced AND NOT traded THEN v1 - v0 ELSE 0 END), 2) AS unexplained_effect,
       round(sum(v1), 2) AS closing_value
FROM parts GROUP BY ALL
