-- The caseload files that are not rejected, each with the last record to take.
-- uses: dated_files, file_cells, file_headers
SELECT file_id, agency_id, file_name, report_month,
       CASE WHEN found_position IS NULL THEN max(row_idx)
            ELSE min(row_idx) FILTER (row_idx > 1 AND position = found_position AND starts_with(cell, 'State Total'))
       END AS last_row
FROM dated_files
JOIN file_cells USING (file_id)
LEFT JOIN (SELECT * FROM file_headers WHERE header = 'County Name') USING (file_id)
WHERE dataset = 'eligibility' AND report_month IS NOT NULL
GROUP BY file_id, agency_id, file_name, report_month, found_position
HAVING last_row >= 1
