-- uses: caseload_numbers
SELECT agency_id, column_name,
       count(*) FILTER (outcome = 'blank') AS blank_cells, count(*) FILTER (outcome = 'parsed') AS parsed_cells,
       count(*) FILTER (outcome = 'nulled') AS nulled_cells, count(*) FILTER (outcome = 'error') AS error_cells
FROM caseload_numbers
GROUP BY ALL
