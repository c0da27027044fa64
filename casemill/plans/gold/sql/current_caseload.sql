-- The latest caseload in the shape of the staged table.
-- uses: latest_caseload
SELECT * EXCLUDE (county_match), county_match AS county_name, NULL AS avg_payment_per_case, NULL AS source_file
FROM latest_caseload
