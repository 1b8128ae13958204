-- Company keys of the summary view against silver and against the scope.
SELECT 'silver' AS source_layer, s.k AS source_keys, d.k AS derived_keys, o.k AS orphans,
       CASE WHEN s.k = d.k AND o.k = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS k FROM (SELECT DISTINCT company_name FROM silver_trades)) s,
     (SELECT count(*) AS k FROM (SELECT DISTINCT company_name FROM company_summary)) d,
     (SELECT count(*) AS k FROM (SELECT company_name FROM company_summary EXCEPT SELECT company_name FROM silver_trades)) o
UNION ALL
SELECT 'scope' AS source_layer, s.k AS source_keys, d.k AS derived_keys, o.k AS orphans,
       CASE WHEN s.k = d.k AND o.k = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS k FROM (SELECT DISTINCT company_name FROM scope)) s,
     (SELECT count(*) AS k FROM (SELECT DISTINCT company_name FROM company_summary)) d,
     (SELECT count(*) AS k FROM (SELECT company_name FROM company_summary EXCEPT SELECT company_name FROM scope)) o
