-- Raw rows that fail a check, each with its reasons.
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY cik, company_name, filing_date, transaction_date, transaction_shares,
    transaction_price, transaction_code, acquired_disposed_code, shares_owned_after, ownership_form, confidence_score,
    deemed_execution_date, source_file, ingest_time) AS number FROM insider_filings),
checked AS (
  SELECT *, number > 1 AS repeated, cik IS NULL OR company_name IS NULL AS keyless,
    (filing_date IS NOT NULL AND NOT regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
    OR (transaction_price IS NOT NULL AND NOT regexp_full_match(transaction_price, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
    OR (filing_date IS NOT NULL AND try_strptime(filing_date, '%Y-%m-%d') IS NULL)
    OR (transaction_price IS NOT NULL AND try_strptime(transaction_price, '%Y-%m-%d') IS NULL)
    OR len(list_filter([transaction_code, acquired_disposed_code, confidence_score, deemed_execution_date],
                       lambda v: v IS NOT NULL AND NOT regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))) > 0
    OR (transaction_code IS NOT NULL AND TRY_CAST(trunc(TRY_CAST(transaction_code AS DOUBLE)) AS BIGINT) IS NULL)
    OR (deemed_execution_date IS NOT NULL AND TRY_CAST(trunc(TRY_CAST(deemed_execution_date AS DOUBLE)) AS INTEGER) IS NULL) AS unread,
    coalesce(ownership_form, '') NOT IN ('A', 'D')
    OR coalesce(CASE WHEN regexp_full_match(deemed_execution_date, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                     THEN trunc(TRY_CAST(deemed_execution_date AS DOUBLE)) END NOT BETWEEN 0 AND 100, FALSE) AS broken
  FROM numbered)
SELECT * EXCLUDE (number, repeated, keyless, unread, broken),
       list_filter([CASE WHEN broken THEN 'business_rule_validation' END, CASE WHEN repeated THEN 'duplicate_detection' END,
                    CASE WHEN keyless THEN 'null_check' END, CASE WHEN unread THEN 'type_validation' END], lambda r: r IS NOT NULL) AS reasons
FROM checked WHERE broken OR repeated OR keyless OR unread
