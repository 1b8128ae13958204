-- Insider sentiment per company and quarter beside its institutional holders then and a quarter later.
WITH ins AS (
  SELECT upper(nfc_normalize(trim(regexp_replace(company_name, '\s+', ' ', 'g')))) AS company_key,
         CAST(date_trunc('quarter', filing_date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_date,
         count(*) FILTER (WHERE acquired_disposed = 'A') AS buy_count, count(*) FILTER (WHERE acquired_disposed = 'D') AS sell_count
  FROM silver_trades WHERE confidence_score >= 50 AND filing_date IS NOT NULL GROUP BY 1, 2),
held AS (SELECT *, left(cusip, 6) AS issuer, upper(nfc_normalize(trim(regexp_replace(issuer_name, '\s+', ' ', 'g')))) AS company_key
         FROM resolved_positions WHERE cusip IS NOT NULL AND quarter_date IS NOT NULL),
named AS (SELECT DISTINCT company_key, quarter_date, issuer,
                 CAST(date_trunc('quarter', quarter_date) + INTERVAL 6 MONTH - INTERVAL 1 DAY AS DATE) AS next_quarter FROM held),
counted AS (
  SELECT n.company_key, n.quarter_date, count(DISTINCT h.cik) FILTER (WHERE h.quarter_date = n.quarter_date) AS holders,
         count(DISTINCT h.cik) FILTER (WHERE h.quarter_date = n.next_quarter) AS next_holders
  FROM named n JOIN held h ON h.issuer = n.issuer AND h.quarter_date IN (n.quarter_date, n.next_quarter)
  WHERE n.next_quarter IN (SELECT quarter_date FROM quarterly_positions)
  GROUP BY 1, 2)
SELECT ins.company_key, ins.quarter_date, buy_count, sell_count,
       CASE WHEN buy_count > sell_count THEN 'BULLISH' WHEN buy_count < sell_count THEN 'BEARISH' ELSE 'NEUTRAL' END AS sentiment,
       holders, next_holders
FROM ins JOIN counted USING (company_key, quarter_date)
WHERE company_key <> '' AND holders > 0
