-- One row per holder cik with its smallest name, under the SHA-256 id of the length-prefixed cik.
SELECT sha256('V' || CAST(length(cik) AS VARCHAR) || ':' || cik) AS institution_id, cik,
       min(company_name) AS company_name
FROM silver_holdings WHERE cik IS NOT NULL GROUP BY cik
