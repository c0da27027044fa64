SELECT agency_id, job_name, last(run_id ORDER BY started_at, run_id) AS last_run_id,
       last(seen.status ORDER BY started_at, run_id) AS last_status,
       max(ended_at) FILTER (seen.status = 'SUCCESS' AND ended_at < TIMESTAMP '2025-01-01') AS last_success_at,
       (DATE '2025-01-01' - last_success_at::DATE)::INTEGER AS days_since_success,
       coalesce(days_since_success > 35, true) AS overdue,
       CASE WHEN NOT overdue AND last_status = 'SUCCESS' THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT DISTINCT agency_id, unnest(['silver', 'gold', 'monitoring']) AS job_name FROM county_reference)
LEFT JOIN (SELECT * FROM job_runs WHERE started_at < TIMESTAMP '2025-01-01') AS seen USING (agency_id, job_name)
GROUP BY agency_id, job_name
