-- Silver holdings: every raw row, filing date parsed.
SELECT cik, company_name,
       CASE WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(filing_date, '%Y-%m-%d') AS DATE) END AS filing_date,
       issuer_name, security_class, cusip, market_value, shares_amount, shares_type, conviction_score
FROM holding_reports
