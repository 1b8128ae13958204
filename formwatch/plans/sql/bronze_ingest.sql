-- The insider feed as received, stamped with the load time.
SELECT * REPLACE (TIMESTAMP '2025-01-01 06:00:00' AS ingest_time) FROM insider_filings
