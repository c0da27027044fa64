-- The Bronze caseload rows that reach validation, standardized and typed.
-- uses: classified_caseload, eligibility_standardized_rows, eligibility_typed_rows
SELECT agency_id, source_file, row_idx, text.report_month, text.county_name,
       typed.* EXCLUDE (agency_id, source_file, row_idx)
FROM classified_caseload
JOIN eligibility_standardized_rows AS text USING (agency_id, source_file, row_idx)
JOIN eligibility_typed_rows AS typed USING (agency_id, source_file, row_idx)
WHERE kind = 'kept'
