-- Company-day sentiment.
SELECT * FROM company_days
