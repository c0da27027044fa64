WITH staged AS (
    SELECT agency_id, upper(trim(county_name, ' ')) AS county_match, count(*) AS found
    FROM eligibility_staged WHERE county_name IS NOT NULL GROUP BY ALL
), listed AS (
    SELECT agency_id, upper(trim(county_name, ' ')) AS county_match, count(*) AS found,
           count(DISTINCT [county_fips, region_code]) AS pairs, min(county_fips) AS code, min(region_code) AS region
    FROM county_reference WHERE county_name IS NOT NULL GROUP BY ALL
)
SELECT agency_id, county_match, coalesce(staged.found, 0) AS staged_rows, coalesce(listed.found, 0) AS reference_rows,
       CASE WHEN pairs = 1 THEN code END AS county_fips, CASE WHEN pairs = 1 THEN region END AS region_code,
       CASE WHEN reference_rows = 0 THEN 'UNMATCHED'
            WHEN pairs > 1 THEN 'AMBIGUOUS'
            WHEN reference_rows > 1 THEN 'DUPLICATE'
            WHEN code IS NULL OR regexp_full_match(region, '0[1-9]|1[01]') IS NOT TRUE THEN 'INCOMPLETE'
            WHEN staged_rows = 0 THEN 'NOT_REPORTED'
            ELSE 'MAPPED' END AS status
FROM staged FULL JOIN listed USING (agency_id, county_match)
