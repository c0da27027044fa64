-- uses: caseload_facts
SELECT agency_id, county_key, month_key, COLUMNS('_count$'), total_payments FROM caseload_facts
