-- Raw insider rows realigned to their real content and typed; text kept as is.
SELECT
  cik,
  company_name,
  CASE WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(filing_date, '%Y-%m-%d') AS DATE) END AS filing_date,
  transaction_date AS insider_name,
  transaction_shares AS security_title,
  CASE WHEN regexp_full_match(transaction_price, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(transaction_price, '%Y-%m-%d') AS DATE) END AS transaction_date,
  TRY_CAST(trunc(CASE WHEN regexp_full_match(transaction_code, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                      THEN TRY_CAST(transaction_code AS DOUBLE) END) AS BIGINT) AS shares,
  CASE WHEN regexp_full_match(acquired_disposed_code, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(acquired_disposed_code AS DOUBLE) END AS price_per_share,
  shares_owned_after AS transaction_code,
  ownership_form AS acquired_disposed,
  CASE WHEN regexp_full_match(confidence_score, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(confidence_score AS DOUBLE) END AS shares_after_transaction,
  TRY_CAST(trunc(CASE WHEN regexp_full_match(deemed_execution_date, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                      THEN TRY_CAST(deemed_execution_date AS DOUBLE) END) AS INTEGER) AS confidence_score,
  source_file,
  ingest_time
FROM insider_filings
