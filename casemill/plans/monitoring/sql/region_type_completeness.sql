-- uses: expected_months, regional_processing
WITH paired AS (
    SELECT *, regexp_full_match(region_code, '0[13-8]|1[01]|02/09')
                  AND processing_type IN ('Applications', 'Redeterminations') AS is_expected,
           row_number() OVER (PARTITION BY agency_id, reporting_month, region_code, processing_type) AS occurrence
    FROM regional_processing
)
SELECT agency_id, reporting_month, count(occurrence) AS row_count,
       20 - count(*) FILTER (is_expected AND occurrence = 1) AS missing_pairs,
       count(*) FILTER (is_expected AND occurrence = 2) AS duplicate_pairs,
       row_count - count(*) FILTER (is_expected) AS unexpected_rows,
       CASE WHEN missing_pairs + duplicate_pairs + unexpected_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM expected_months LEFT JOIN paired USING (agency_id, reporting_month)
GROUP BY agency_id, reporting_month
