-- The distinct texts in the second record of each opened file.
-- uses: file_cells
SELECT file_id, trim(regexp_replace(cell, '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ') AS header,
       min(position) AS found_position, count(*) AS occurrences
FROM file_cells
WHERE row_idx = 1 AND header <> ''
GROUP BY ALL
