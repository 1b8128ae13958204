-- Distinct labels.
SELECT DISTINCT sentiment AS option FROM company_days WHERE sentiment IS NOT NULL
