-- uses: expected_months, regional_processing
WITH compared AS (
    SELECT agency_id, reporting_month, processing_type, count(*) FILTER (reported = reporting_month) > 0 AS has_rows,
           sum(timely_count) FILTER (reported = reporting_month) AS timely,
           nullif(sum(disposed_count) FILTER (reported = reporting_month), 0) AS disposed,
           sum(timely_count) FILTER (list_contains(earlier_months, reported)) AS earlier_timely,
           nullif(sum(disposed_count) FILTER (list_contains(earlier_months, reported)), 0) AS earlier_disposed
    FROM (SELECT *, unnest(['Applications', 'Redeterminations']) AS processing_type FROM expected_months)
    LEFT JOIN (SELECT * RENAME (reporting_month AS reported) FROM regional_processing)
        USING (agency_id, processing_type)
    GROUP BY ALL
)
SELECT agency_id, reporting_month, processing_type, timely / disposed AS current_rate,
       earlier_timely / earlier_disposed AS baseline_rate, 100 * (current_rate - baseline_rate) AS change_points,
       CASE WHEN NOT has_rows THEN 'FAIL'
            WHEN 10 * abs(timely * earlier_disposed - earlier_timely * disposed) >= abs(disposed * earlier_disposed)
                THEN 'WARN'
            ELSE 'PASS' END AS status,
       CASE status WHEN 'PASS' THEN 'INFO' WHEN 'WARN' THEN 'MEDIUM' ELSE 'HIGH' END AS severity
FROM compared
