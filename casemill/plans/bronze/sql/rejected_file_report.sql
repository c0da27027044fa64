-- uses: dated_files, file_cells, caseload_sheets
SELECT file_id, agency_id, dataset, file_name, report_month,
       CASE WHEN report_month IS NULL THEN 'NO_MONTH'
            WHEN dataset = 'timeliness' THEN CASE WHEN last_record IS NULL THEN 'NO_RECORDS' END
            WHEN last_record IS NULL OR last_record = 0 THEN 'NO_HEADER'
            WHEN file_id NOT IN (SELECT file_id FROM caseload_sheets) THEN 'NO_STATE_TOTAL' END AS rejection
FROM dated_files
LEFT JOIN (SELECT file_id, max(row_idx) AS last_record FROM file_cells GROUP BY ALL) USING (file_id)
WHERE is_opened AND dataset IN ('eligibility', 'timeliness') AND rejection IS NOT NULL
