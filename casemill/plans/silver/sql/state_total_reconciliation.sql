-- uses: trimmed_caseload, caseload_numbers
WITH placed AS (
    SELECT agency_id, source_file, row_idx, coalesce(label IN ('STATE OFFICE', 'CALL CENTERS'), false) AS is_office,
           min(row_idx) FILTER (starts_with(label, 'STATE TOTAL'))
               OVER (PARTITION BY agency_id, source_file) AS control,
           control IS NULL OR row_idx < control AS is_above
    FROM trimmed_caseload
)
SELECT agency_id, source_file, column_name AS measure,
       coalesce(sum(amount) FILTER (is_above AND NOT is_office), 0) AS county_sum,
       coalesce(sum(amount) FILTER (is_above AND is_office), 0) AS office_sum,
       sum(amount) FILTER (row_idx = control) AS control_value,
       control_value - county_sum - office_sum AS difference,
       CASE WHEN difference IS NULL THEN 'NO_TOTAL' WHEN difference = 0 THEN 'MATCH' ELSE 'MISMATCH' END AS outcome
FROM placed JOIN caseload_numbers USING (agency_id, source_file, row_idx)
WHERE column_name IN ('case_count', 'eligible_individual_count', 'total_payments')
GROUP BY agency_id, source_file, column_name
