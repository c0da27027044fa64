-- uses: report_lines, timeliness_workbook_structure
SELECT agency_id, source_file, row_idx, reporting_month, processing_type, c0 AS region_code,
       nullif(c1, '') AS disposed_text, nullif(c2, '') AS timely_text, nullif(c3, '') AS percent_text
FROM report_lines JOIN timeliness_workbook_structure USING (agency_id, source_file)
WHERE role = 'detail' AND status = 'OK'
