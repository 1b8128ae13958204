-- Price moves in the 90 days after buy and sell signals, by quarter, side and strength.
WITH keyed AS (
  SELECT *, nullif(upper(nfc_normalize(trim(regexp_replace(security_title, '\s+', ' ', 'g')))), '') AS title FROM silver_trades),
quoted AS (SELECT cik, title, transaction_date AS day, median(price_per_share) AS price FROM keyed
           WHERE price_per_share > 0 AND transaction_date IS NOT NULL AND title IS NOT NULL GROUP BY 1, 2, 3),
sent AS (
  SELECT cik, title, filing_date, CASE acquired_disposed WHEN 'A' THEN 'BUY' WHEN 'D' THEN 'SELL' END AS signal_type,
         CASE WHEN confidence_score >= 80 THEN 'STRONG' WHEN confidence_score >= 60 THEN 'MODERATE' ELSE 'WEAK' END AS signal_strength
  FROM keyed WHERE confidence_score >= 50 AND filing_date <= DATE '2024-12-31' - 90 AND acquired_disposed IN ('A', 'D')),
filed AS (SELECT DISTINCT cik, title, filing_date FROM sent),
moved AS (
  SELECT f.cik, f.title, f.filing_date, arg_max(price, day) FILTER (WHERE day <= f.filing_date) AS entry_price,
         arg_max(price, day) FILTER (WHERE day > f.filing_date) AS exit_price
  FROM filed f JOIN quoted q ON q.cik = f.cik AND q.title = f.title AND day BETWEEN f.filing_date - 90 AND f.filing_date + 90
  GROUP BY 1, 2, 3)
SELECT CAST(date_trunc('quarter', filing_date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_date, signal_type, signal_strength,
       count(*) AS signals, count(exit_price / entry_price) AS priced_signals, count(*) FILTER (WHERE exit_price > entry_price) AS rises,
       count(*) FILTER (WHERE exit_price < entry_price) AS falls, avg(100 * (exit_price / entry_price - 1)) AS avg_return_pct
FROM sent LEFT JOIN moved USING (cik, title, filing_date) GROUP BY 1, 2, 3
