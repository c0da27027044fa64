-- uses: latest_caseload, silver_eligibility_publish
WITH batch AS (
    SELECT agency_id, upper(trim(county_name, ' ')) AS county_match, report_month, COLUMNS('_count$|^total_payments$')
    FROM silver_eligibility_publish
    QUALIFY row_number() OVER (
        PARTITION BY agency_id, county_match, report_month ORDER BY source_file DESC, row_idx DESC
    ) = 1
)
SELECT batch.*, CASE WHEN loaded_at IS NULL THEN 'INSERTED' ELSE 'UPDATED' END AS merge_action
FROM batch LEFT JOIN latest_caseload USING (agency_id, county_match, report_month)
UNION ALL
SELECT * EXCLUDE (loaded_at, first_loaded_at), 'KEPT'
FROM latest_caseload ANTI JOIN batch USING (agency_id, county_match, report_month)
