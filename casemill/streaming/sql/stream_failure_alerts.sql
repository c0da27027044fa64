SELECT agency_id, check_name, reporting_month, min(run_timestamp) OVER alert AS first_failed_at,
       max(run_timestamp) OVER alert AS last_failed_at, count(DISTINCT run_id) OVER alert AS failing_runs,
       actual_value, message
FROM monitoring_results
WHERE status = 'FAIL'
WINDOW alert AS (PARTITION BY agency_id, check_name, reporting_month)
QUALIFY row_number() OVER (
    alert ORDER BY run_timestamp DESC NULLS LAST, actual_value DESC NULLS LAST, message DESC NULLS LAST
) = 1
