-- Quarterly position lines of each position's latest load; lines that can't be replaced all stay.
SELECT DISTINCT line_id, quarter_date, cik, company_name,
       CASE WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(filing_date, '%Y-%m-%d') AS DATE) END AS filing_date,
       issuer_name, security_class, cusip, market_value, shares_amount, shares_type, conviction_score
FROM quarterly_positions AS q
WHERE cusip IS NULL OR quarter_date IS NULL OR ingest_time = (
  SELECT max(ingest_time) FROM quarterly_positions AS p
  WHERE p.cik = q.cik AND p.cusip = q.cusip AND p.quarter_date = q.quarter_date)
