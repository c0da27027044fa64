-- uses: dated_files, file_cells, caseload_sheets
WITH ingested AS (
    SELECT file_id, last_row - 1 AS row_count FROM caseload_sheets
    UNION ALL
    SELECT file_id, max(row_idx) + 1
    FROM dated_files JOIN file_cells USING (file_id)
    WHERE dataset = 'timeliness' AND report_month IS NOT NULL
    GROUP BY file_id
)
SELECT file_id, agency_id, dataset, report_month,
       CASE WHEN NOT is_opened OR dataset NOT IN ('eligibility', 'timeliness') THEN 'SKIPPED'
            WHEN row_count IS NULL THEN 'REJECTED'
            ELSE 'INGESTED' END AS status,
       coalesce(row_count, 0)::BIGINT AS bronze_rows
FROM dated_files LEFT JOIN ingested USING (file_id)
