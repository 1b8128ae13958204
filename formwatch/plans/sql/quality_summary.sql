-- Per run of the check history.
SELECT run_id, max(execution_date) AS execution_date, count(*) AS total,
       count(*) FILTER (WHERE status = 'PASS') AS passed, count(*) FILTER (WHERE status = 'FAIL') AS failed,
       (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(count(*) FILTER (WHERE status = 'PASS') * 100) * sign(count(*)) * CAST((2 * 10 * abs(count(*) FILTER (WHERE status = 'PASS') * 100) + abs(count(*))) // (2 * abs(count(*))) AS DOUBLE) / 10 END) AS success_rate,
       CASE WHEN count(*) FILTER (WHERE status = 'PASS') = count(*) THEN 'SUCCESS' ELSE 'PARTIAL' END AS overall_status
FROM check_results GROUP BY run_id
