-- uses: report_figures
SELECT agency_id, source_file, row_idx, reporting_month, processing_type, c0 AS region_code,
       disposed_count, timely_count, source_percent, conversion_error
FROM report_figures
WHERE role = 'detail'
