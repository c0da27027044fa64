-- uses: processing_facts, regional_caseload
SELECT 'processing' AS extract_name, agency_id, reporting_month, count(*) AS row_count,
       sum(disposed_count)::BIGINT AS volume, sum(timely_count)::BIGINT AS total_timely, NULL AS total_payments
FROM processing_facts
WHERE year = 2024
GROUP BY agency_id, reporting_month
UNION ALL
SELECT 'caseload', agency_id, report_month, count(*), sum(case_count)::BIGINT, NULL, sum(total_payments)
FROM regional_caseload
WHERE starts_with(report_month, '2024')
GROUP BY agency_id, report_month
