-- uses: caseload_sheets, file_cells, file_headers, standard_headers
SELECT agency_id, file_name AS source_file, row_idx, report_month,
       max(value) FILTER (expected_position = 1) AS county_name,
       max(value) FILTER (expected_position = 2) AS case_count,
       max(value) FILTER (expected_position = 3) AS eligible_individual_count,
       max(value) FILTER (expected_position = 4) AS eligible_under_5_count,
       max(value) FILTER (expected_position = 5) AS eligible_5_17_count,
       max(value) FILTER (expected_position = 6) AS eligible_18_59_count,
       max(value) FILTER (expected_position = 7) AS eligible_60_64_count,
       max(value) FILTER (expected_position = 8) AS eligible_65_plus_count,
       max(value) FILTER (expected_position = 9) AS total_payments,
       max(value) FILTER (expected_position = 10) AS avg_payment_per_case
FROM caseload_sheets
JOIN (SELECT *, nullif(cell, '') AS value FROM file_cells) USING (file_id)
LEFT JOIN (
    SELECT file_id, found_position AS position, expected_position
    FROM file_headers JOIN standard_headers USING (header)
) USING (file_id, position)
WHERE row_idx BETWEEN 2 AND last_row
GROUP BY file_id, agency_id, file_name, row_idx, report_month
