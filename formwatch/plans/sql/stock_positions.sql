-- A holder's stock per issuer and quarter, without notes and options.
SELECT cik, quarter_date, left(cusip, 6) AS issuer, sum(shares_amount) AS shares,
       CAST(sum(CAST(market_value AS DECIMAL(38,12))) AS DOUBLE) AS market_value
FROM resolved_positions
WHERE cusip IS NOT NULL AND quarter_date IS NOT NULL
  AND shares_type IS DISTINCT FROM 'PRN' AND coalesce(security_class, '') NOT IN ('CALL', 'PUT')
GROUP BY ALL
