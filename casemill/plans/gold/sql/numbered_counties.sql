-- The county list with its surrogate keys.
SELECT row_number() OVER (
           ORDER BY agency_id, county_fips NULLS LAST, county_name NULLS LAST, region_code NULLS LAST
       ) AS county_key,
       agency_id, county_fips, county_name, region_code,
       CASE WHEN regexp_full_match(region_code, '0[1-9]|1[01]') THEN region_code::INTEGER END AS region_key
FROM county_reference
