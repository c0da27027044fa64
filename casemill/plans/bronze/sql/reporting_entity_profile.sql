-- uses: trimmed_caseload, county_labels
SELECT agency_id, written AS county_name, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
       CASE WHEN label IS NULL OR label = '' THEN 'MISSING'
            WHEN label IN ('STATE TOTAL', 'STATE TOTAL1', 'STATE TOTAL¹', 'STATE OFFICE', 'CALL CENTERS')
                THEN 'NON_GEOGRAPHIC'
            WHEN is_listed THEN 'COUNTY'
            ELSE 'UNRECOGNIZED' END AS entity_class
FROM trimmed_caseload LEFT JOIN county_labels USING (agency_id, label)
GROUP BY agency_id, written, label, is_listed
