-- Company-day sentiment once the whole input streamed in.
SELECT * FROM company_days
