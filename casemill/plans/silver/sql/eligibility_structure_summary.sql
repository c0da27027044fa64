-- uses: classified_caseload, standard_headers
SELECT agency_id, source_file, count(*) AS input_rows, count(*) FILTER (kind = 'empty') AS empty_rows,
       (10 - list_unique(flatten(list([slot FOR slot IN range(1, 11) IF cells[slot] IS NOT NULL]))))::INTEGER
           AS empty_columns,
       count(*) FILTER (kind = 'non-geographic') AS non_geographic_rows,
       count(*) FILTER (kind = 'kept') AS output_rows,
       count(*) FILTER (kind = 'kept' AND place <= 10 AND is_header) AS repeated_header_rows,
       CASE WHEN output_rows = 0 THEN 'EMPTY' ELSE 'OK' END AS status
FROM (
    SELECT *, row_number() OVER (PARTITION BY agency_id, source_file, kind ORDER BY row_idx) AS place,
           cells IS NOT DISTINCT FROM (SELECT list(header ORDER BY expected_position) FROM standard_headers)
               AS is_header
    FROM classified_caseload
)
GROUP BY agency_id, source_file
