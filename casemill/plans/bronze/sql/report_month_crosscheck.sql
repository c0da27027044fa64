-- uses: dated_files, file_cells, month_names
WITH records AS (
    SELECT file_id, row_idx, max(text) FILTER (position = 1) AS first_cell, max(text) FILTER (position = 2) AS second_cell
    FROM (SELECT *, regexp_replace(cell, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS text FROM file_cells)
    GROUP BY ALL
), titles AS (
    SELECT file_id, digits, regexp_extract(lower(first_cell), '(?s)^.*?' || name || ' \d{4}') AS through_year
    FROM records, month_names
    WHERE row_idx = 0
), stated AS (
    SELECT file_id, arg_min(right(through_year, 4) || '-' || digits, length(through_year)) AS month
    FROM titles WHERE through_year <> '' GROUP BY file_id
    UNION
    SELECT file_id, second_cell FROM records
    WHERE first_cell = 'Period' AND regexp_full_match(second_cell, '\d{4}-(0[1-9]|1[0-2])')
)
SELECT file_id, agency_id, dataset, file_name, report_month AS name_month, min(month) AS sheet_month,
       CASE WHEN count(month) = 0 THEN 'NOT_STATED'
            WHEN count(month) > 1 THEN 'CONFLICTING'
            WHEN report_month IS NULL THEN 'NO_NAME_MONTH'
            WHEN report_month <> sheet_month THEN 'MISMATCH'
            ELSE 'MATCH' END AS status
FROM dated_files LEFT JOIN stated USING (file_id)
WHERE is_opened AND dataset IN ('eligibility', 'timeliness')
GROUP BY file_id, agency_id, dataset, file_name, report_month
