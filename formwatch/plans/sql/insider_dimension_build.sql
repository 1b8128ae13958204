-- Each named insider with each company cik, under the SHA-256 id of the length-prefixed name.
SELECT sha256('V' || CAST(length(insider_name) AS VARCHAR) || ':' || insider_name) AS insider_id,
       insider_name, company_cik
FROM (SELECT DISTINCT insider_name, cik AS company_cik FROM silver_trades WHERE insider_name IS NOT NULL)
