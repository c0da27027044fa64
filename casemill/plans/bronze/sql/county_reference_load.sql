-- uses: dated_files, file_cells
WITH records AS (
    SELECT file_id, agency_id, row_idx,
           max(cell) FILTER (position = 1) AS county_name,
           max(cell) FILTER (position = 2) AS county_fips,
           max(cell) FILTER (position = 3) AS region_code,
           max(position) AS width
    FROM dated_files JOIN file_cells USING (file_id)
    WHERE dataset = 'reference' AND cell <> ''
    GROUP BY ALL
)
SELECT * EXCLUDE (width),
       CASE WHEN width > 3 THEN 'EXTRA_FIELD'
            WHEN county_name IS NULL OR county_fips IS NULL OR region_code IS NULL THEN 'MISSING_FIELD'
            WHEN NOT regexp_full_match(county_fips, '\d+') THEN 'BAD_FIPS'
            WHEN NOT regexp_full_match(region_code, '0[1-9]|1[01]') THEN 'BAD_REGION'
            WHEN count(*) OVER (PARTITION BY file_id, county_fips) > 1 THEN 'DUPLICATE_FIPS'
            ELSE 'OK' END AS status
FROM records
WHERE row_idx > 0 AND file_id IN (
    SELECT file_id FROM records
    WHERE row_idx = 0 AND county_name = 'COUNTY_NAME' AND county_fips = 'COUNTY_FIPS' AND region_code = 'REGION_CODE'
)
