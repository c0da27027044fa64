-- The last change of each county code.
SELECT * FROM county_changes
QUALIFY row_number() OVER (PARTITION BY agency_id, county_fips ORDER BY changed_at DESC, change_id DESC) = 1
