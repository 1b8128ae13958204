-- Connected components of ids and names: ids reachable from each id through shared names.
WITH RECURSIVE edges AS (
  SELECT DISTINCT cik, company_name AS name
  FROM (SELECT cik, company_name FROM silver_trades UNION ALL SELECT cik, company_name FROM silver_holdings)
  WHERE cik IS NOT NULL AND company_name IS NOT NULL),
linked AS (SELECT DISTINCT e1.cik AS a, e2.cik AS b FROM edges e1 JOIN edges e2 ON e1.name = e2.name),
reach(a, b) AS (
  SELECT a, b FROM linked
  UNION
  SELECT r.a, l.b FROM reach r JOIN linked l ON r.b = l.a),
ids AS (
  SELECT DISTINCT cik FROM (SELECT cik FROM silver_trades UNION ALL SELECT cik FROM silver_holdings)
  WHERE cik IS NOT NULL),
groups AS (
  SELECT i.cik, coalesce(min(r.b), i.cik) AS group_id, greatest(count(DISTINCT r.b), 1) AS group_size
  FROM ids i LEFT JOIN reach r ON r.a = i.cik GROUP BY i.cik),
names AS (
  SELECT r.a AS cik, count(DISTINCT e.name) AS names FROM reach r JOIN edges e ON e.cik = r.b GROUP BY r.a)
SELECT g.cik, g.group_id, CAST(g.group_size AS BIGINT) AS group_size, CAST(coalesce(n.names, 0) AS BIGINT) AS names
FROM groups g LEFT JOIN names n ON n.cik = g.cik
