SELECT *, dense_rank() OVER (PARTITION BY agency_id ORDER BY run_timestamp DESC NULLS LAST) AS recency_rank,
       status = 'FAIL' AS needs_alert
FROM monitoring_results
WHERE status IN ('WARN', 'FAIL')
