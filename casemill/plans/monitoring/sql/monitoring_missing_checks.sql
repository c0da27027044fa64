WITH expected AS (
    SELECT run_id, agency_id, unnest((SELECT list(check_name) FROM check_catalog)) AS check_name, started_at,
           status AS run_status
    FROM job_runs WHERE job_name = 'monitoring'
)
SELECT run_id, agency_id, check_name, health_domain, started_at, run_status,
       (SELECT count(*) FROM check_catalog) - count(*) OVER (PARTITION BY run_id) AS checks_recorded
FROM expected
JOIN check_catalog USING (check_name)
ANTI JOIN monitoring_results USING (agency_id, run_id, check_name)
