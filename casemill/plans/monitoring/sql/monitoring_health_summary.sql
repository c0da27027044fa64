SELECT agency_id, health_domain, status, count(*) AS check_count, max(run_timestamp) AS last_run_at
FROM monitoring_results
GROUP BY ALL
