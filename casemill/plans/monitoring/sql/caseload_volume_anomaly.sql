-- uses: expected_months
WITH compared AS (
    SELECT agency_id, reporting_month, count(*) FILTER (report_month = reporting_month) > 0 AS has_rows,
           sum(cases) FILTER (report_month = reporting_month) AS total,
           sum(cases) FILTER (list_contains(earlier_months, report_month)) AS earlier,
           count(cases) FILTER (list_contains(earlier_months, report_month)) AS known
    FROM expected_months
    LEFT JOIN (SELECT agency_id, report_month, sum(case_count) AS cases FROM eligibility_staged GROUP BY ALL)
        USING (agency_id)
    GROUP BY ALL
)
SELECT agency_id, reporting_month, total::BIGINT AS total_cases, earlier / nullif(known, 0) AS baseline_cases,
       (total - baseline_cases) / nullif(baseline_cases, 0) AS deviation,
       CASE WHEN NOT has_rows THEN 'FAIL'
            WHEN earlier <> 0 AND 4 * abs(total * known - earlier) >= abs(earlier) THEN 'WARN'
            ELSE 'PASS' END AS status,
       CASE status WHEN 'PASS' THEN 'INFO' WHEN 'WARN' THEN 'MEDIUM' ELSE 'HIGH' END AS severity
FROM compared
