-- Runs of filing days on which a company id went by the same name.
WITH filed AS (
  SELECT cik, filing_date, upper(nfc_normalize(trim(regexp_replace(company_name, '\s+', ' ', 'g')))) AS company_key
  FROM (SELECT cik, company_name, filing_date FROM silver_trades UNION ALL SELECT cik, company_name, filing_date FROM silver_holdings)
  WHERE cik IS NOT NULL AND company_name IS NOT NULL AND filing_date <= DATE '2024-12-31'),
daily AS (
  SELECT cik, filing_date, company_key FROM (SELECT *, count(*) AS n FROM filed WHERE company_key <> '' GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY cik, filing_date ORDER BY n DESC, company_key) = 1),
starts AS (
  SELECT * FROM daily QUALIFY company_key IS DISTINCT FROM lag(company_key) OVER (PARTITION BY cik ORDER BY filing_date))
SELECT cik, company_key, filing_date AS valid_from,
       CAST(lead(filing_date) OVER (PARTITION BY cik ORDER BY filing_date) - 1 AS DATE) AS valid_to
FROM starts
