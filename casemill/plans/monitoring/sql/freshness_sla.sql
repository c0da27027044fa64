-- uses: expected_months
WITH loads AS (
    SELECT 'eligibility' AS dataset, agency_id, report_month AS reporting_month, loaded_at FROM eligibility_staged
    UNION ALL
    SELECT 'timeliness', agency_id, reporting_month, loaded_at FROM timeliness_staged
)
SELECT dataset, agency_id, reporting_month,
       min(loaded_at) FILTER (loaded_at::DATE <= DATE '2025-01-20') AS first_loaded_at,
       (first_day + INTERVAL 1 MONTH)::DATE + 14 AS due_date, last_day(due_date) AS deadline,
       greatest(coalesce(first_loaded_at::DATE, DATE '2025-01-20') - due_date, 0)::INTEGER AS days_late,
       CASE WHEN days_late = 0 THEN 'PASS' WHEN due_date + days_late <= deadline THEN 'WARN' ELSE 'FAIL' END AS status,
       CASE status WHEN 'PASS' THEN 'INFO' WHEN 'WARN' THEN 'MEDIUM' ELSE 'HIGH' END AS severity
FROM (SELECT *, unnest(['eligibility', 'timeliness']) AS dataset FROM expected_months)
LEFT JOIN loads USING (dataset, agency_id, reporting_month)
GROUP BY dataset, agency_id, reporting_month, first_day
