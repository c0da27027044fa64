-- uses: numbered_counties
SELECT * EXCLUDE (region_code) FROM numbered_counties
