-- The rows of sound processing reports with their counts and rate.
-- uses: report_lines, timeliness_workbook_structure
WITH numbers AS (
    SELECT agency_id, source_file, row_idx, cell,
           regexp_extract(replace(text, ',', ''), '^([+-]?)(\d*)\.?(\d*)[eE]?(.*)',
                          ['sign', 'whole', 'fraction', 'exponent']) AS part,
           repeat('0', 100) || part['whole'] || part['fraction'] || repeat('0', 100) AS digits,
           100 + length(part['whole'])
               + least(greatest(coalesce(try_cast(part['exponent'] AS DOUBLE), 0), -99), 99)::INTEGER AS point,
           CASE WHEN rtrim(substr(digits, point + 1), '0') = ''
                THEN try_cast(part['sign'] || left(digits, point) AS BIGINT) END AS value
    FROM report_lines UNPIVOT (text FOR cell IN (c1, c2))
    WHERE regexp_full_match(replace(text, ',', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
), counts AS (
    SELECT agency_id, source_file, row_idx, max(value) FILTER (cell = 'c1') AS disposed_count,
           max(value) FILTER (cell = 'c2') AS timely_count, bool_or(value IS NULL) AS has_bad_count
    FROM numbers
    GROUP BY ALL
)
SELECT *,
       CASE WHEN ends_with(c3, '%')
            THEN regexp_replace(replace(left(c3, -1), ',', ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
            ELSE c3 END AS printed,
       CASE WHEN regexp_full_match(printed, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(printed AS DOUBLE)) THEN printed::DOUBLE END AS share,
       CASE WHEN ends_with(c3, '%') THEN share / 100 WHEN share BETWEEN 0 AND 1 THEN share END AS source_percent,
       coalesce(has_bad_count, false) OR (c3 <> '' AND source_percent IS NULL) AS conversion_error
FROM report_lines
JOIN timeliness_workbook_structure USING (agency_id, source_file)
LEFT JOIN counts USING (agency_id, source_file, row_idx)
WHERE status = 'OK'
