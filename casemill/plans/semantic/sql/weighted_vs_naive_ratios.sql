-- uses: processing_facts, regional_caseload
SELECT metric, agency_id, reporting_month, avg(part / nullif(whole, 0)) AS naive_value,
       sum(part) / nullif(sum(whole), 0) AS governed_value
FROM (
    SELECT 'timeliness_rate' AS metric, agency_id, reporting_month, timely_count::DECIMAL(38, 2) AS part,
           disposed_count::DOUBLE AS whole
    FROM processing_facts WHERE processing_type = 'Applications'
    UNION ALL
    SELECT 'avg_payment_per_case', agency_id, report_month, total_payments, case_count FROM regional_caseload
)
GROUP BY ALL
