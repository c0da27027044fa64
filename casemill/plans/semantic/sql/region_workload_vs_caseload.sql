-- uses: processing_facts, regional_caseload
SELECT *, 1000 * applications_disposed / nullif(total_cases, 0) AS applications_per_1000_cases
FROM (
    SELECT agency_id, CASE WHEN region_key IN (2, 9) THEN '02/09' ELSE region_code END AS region_code,
           report_month AS reporting_month, sum(case_count)::BIGINT AS total_cases
    FROM regional_caseload GROUP BY ALL
)
FULL JOIN (
    SELECT agency_id, region_code, reporting_month,
           sum(disposed_count) FILTER (processing_type = 'Applications')::BIGINT AS applications_disposed,
           sum(disposed_count) FILTER (processing_type = 'Redeterminations')::BIGINT AS redeterminations_disposed
    FROM processing_facts GROUP BY ALL
) USING (agency_id, region_code, reporting_month)
