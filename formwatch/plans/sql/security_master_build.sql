-- The company id that most of each issuer's reported positions belong to, by the companies' names.
WITH owned AS (
  SELECT upper(nfc_normalize(trim(regexp_replace(company_name, '\s+', ' ', 'g')))) AS name,
         CASE WHEN length(cik) < 10 THEN lpad(cik, 10, '0') ELSE cik END AS cik, count(*) AS n
  FROM silver_trades WHERE trim(cik) <> '' GROUP BY 1, 2),
owner AS (SELECT name, cik FROM owned WHERE name <> '' QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, cik) = 1),
reported AS (
  SELECT cusip, issuer_name FROM holding_reports
  UNION ALL SELECT cusip, issuer_name FROM (SELECT DISTINCT ON (line_id) * FROM quarterly_positions)),
counted AS (
  SELECT left(cusip, 6) AS issuer, cik, count(*) AS n
  FROM reported LEFT JOIN owner ON name = upper(nfc_normalize(trim(regexp_replace(issuer_name, '\s+', ' ', 'g'))))
  WHERE cusip IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY issuer ORDER BY cik IS NULL, n DESC, cik) AS place FROM counted)
SELECT issuer, max(cik) FILTER (WHERE place = 1) AS cik, CAST(sum(n) AS BIGINT) AS positions,
       CAST(coalesce(sum(n) FILTER (WHERE place = 1 AND cik IS NOT NULL), 0) AS BIGINT) AS matched_positions, count(cik) AS candidates
FROM ranked GROUP BY 1
