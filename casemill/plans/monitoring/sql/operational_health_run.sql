-- uses: freshness_sla, monitoring_missing_checks
WITH jobs AS (
    SELECT agency_id, job_name, last(seen.run_id ORDER BY started_at, seen.run_id) AS run_id,
           last(status ORDER BY started_at, seen.run_id) AS last_status,
           DATE '2025-01-20' - max(ended_at::DATE) FILTER (status = 'SUCCESS' AND ended_at < DATE '2025-01-20') AS days
    FROM (SELECT DISTINCT agency_id, unnest(['silver', 'gold', 'monitoring']) AS job_name FROM county_reference)
    LEFT JOIN (SELECT * FROM job_runs WHERE started_at < DATE '2025-01-20') AS seen USING (agency_id, job_name)
    GROUP BY agency_id, job_name
), checks(agency_id, check_name, observed, status) AS (
    SELECT agency_id, upper(dataset) || '_FRESHNESS_SLA', days_late::DOUBLE, status
    FROM freshness_sla WHERE reporting_month = '2024-12'
    UNION ALL
    SELECT agency_id, upper(job_name) || '_JOB_CADENCE', days,
           if(days <= 35 AND last_status = 'SUCCESS', 'PASS', 'FAIL')
    FROM jobs
    UNION ALL
    SELECT agency_id, 'MONITORING_COMPLETENESS', if(run_id IS NULL, NULL, count(check_name)) AS skipped,
           if(skipped = 0, 'PASS', 'FAIL')
    FROM jobs LEFT JOIN monitoring_missing_checks USING (agency_id, run_id)
    WHERE job_name = 'monitoring'
    GROUP BY agency_id, run_id
)
SELECT *, CASE status WHEN 'PASS' THEN 'INFO' WHEN 'WARN' THEN 'MEDIUM' ELSE 'HIGH' END AS severity FROM checks
