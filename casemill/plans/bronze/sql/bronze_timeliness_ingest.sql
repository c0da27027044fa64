-- uses: dated_files, file_cells
SELECT agency_id, file_name AS source_file, row_idx, report_month,
       coalesce(max(cell) FILTER (position = 1), '') AS c0,
       coalesce(max(cell) FILTER (position = 2), '') AS c1,
       coalesce(max(cell) FILTER (position = 3), '') AS c2,
       coalesce(max(cell) FILTER (position = 4), '') AS c3
FROM dated_files JOIN file_cells USING (file_id)
WHERE dataset = 'timeliness' AND report_month IS NOT NULL
GROUP BY file_id, agency_id, file_name, row_idx, report_month
