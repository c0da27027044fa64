SELECT agency_id, count(*) AS result_count,
       result_count - count(*) FILTER (status IN ('PASS', 'WARN', 'FAIL')) AS invalid_status_count,
       result_count - count(*) FILTER (severity IN ('INFO', 'MEDIUM', 'HIGH')) AS invalid_severity_count,
       count(*) FILTER (run_id IS NULL OR run_timestamp IS NULL OR health_domain IS NULL OR check_name IS NULL
                        OR object_name IS NULL OR status IS NULL OR severity IS NULL) AS incomplete_result_count,
       if(invalid_status_count + invalid_severity_count + incomplete_result_count = 0, 'PASS', 'FAIL') AS gate_status
FROM monitoring_results
GROUP BY agency_id
