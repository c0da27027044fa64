-- uses: numbered_counties
SELECT *, 'Region ' || region_code AS region_name
FROM (
    SELECT agency_id, region_key, region_code FROM numbered_counties WHERE region_key IS NOT NULL
    UNION
    SELECT agency_id, 12, '02/09' FROM county_reference
)
