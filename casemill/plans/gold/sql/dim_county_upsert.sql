-- uses: numbered_counties, latest_county_edits
SELECT county_key, agency_id, county_fips, county_name, region_code, 'KEPT' AS merge_action
FROM numbered_counties ANTI JOIN latest_county_edits USING (agency_id, county_fips)
UNION ALL
SELECT county_key, agency_id, county_fips, edit.county_name, edit.region_code, 'UPDATED'
FROM numbered_counties JOIN latest_county_edits AS edit USING (agency_id, county_fips)
WHERE change_type <> 'retire'
UNION ALL
SELECT (SELECT count(*) FROM county_reference) + row_number() OVER (ORDER BY agency_id, county_fips),
       agency_id, county_fips, county_name, region_code, 'INSERTED'
FROM latest_county_edits ANTI JOIN county_reference USING (agency_id, county_fips)
WHERE change_type <> 'retire'
