-- Insider activity beside institutional conviction per normalized company name.
WITH ins AS (
  SELECT upper(nfc_normalize(trim(regexp_replace(company_name, '\s+', ' ', 'g')))) AS company_key,
         count(*) AS trades, count(*) FILTER (WHERE acquired_disposed = 'A') AS buys,
         count(*) FILTER (WHERE acquired_disposed = 'D') AS sells
  FROM scope GROUP BY 1),
hol AS (
  SELECT upper(nfc_normalize(trim(regexp_replace(issuer_name, '\s+', ' ', 'g')))) AS company_key,
         count(DISTINCT cik) AS holders, (CASE WHEN (count(conviction_score)) = 0 THEN NULL ELSE sign(sum(conviction_score)) * sign(count(conviction_score)) * CAST((2 * 100 * abs(sum(conviction_score)) + abs(count(conviction_score))) // (2 * abs(count(conviction_score))) AS DOUBLE) / 100 END) AS avg_conviction,
         CAST(sum(CAST(market_value AS DECIMAL(38,12))) AS DOUBLE) AS market_value
  FROM silver_holdings WHERE filing_date >= DATE '2024-12-31' - 365 AND conviction_score IS NOT NULL GROUP BY 1)
SELECT ins.company_key, ins.trades, ins.buys, ins.sells, hol.holders, hol.avg_conviction, hol.market_value
FROM ins JOIN hol ON ins.company_key = hol.company_key
WHERE ins.company_key IS NOT NULL AND ins.company_key <> ''
