-- uses: dated_files, file_headers, standard_headers
WITH sheets AS (
    SELECT file_id, agency_id FROM dated_files WHERE dataset = 'eligibility' AND is_opened
), wanted AS (
    SELECT file_id, unnest((SELECT list(header) FROM standard_headers)) AS header FROM sheets
)
SELECT file_id, agency_id, header,
       CASE WHEN found_position IS NULL THEN 'MISSING'
            WHEN expected_position IS NULL THEN 'UNEXPECTED'
            WHEN occurrences > 1 THEN 'REPEATED'
            WHEN found_position <> expected_position THEN 'MOVED' END AS finding,
       expected_position, found_position
FROM (SELECT * FROM wanted FULL JOIN file_headers USING (file_id, header))
JOIN sheets USING (file_id)
LEFT JOIN standard_headers USING (header)
WHERE finding IS NOT NULL
