-- uses: regional_caseload, eligibility_validation_report
SELECT agency_id, county_fips, county_name, region_code, report_month, COLUMNS('_count$'), total_payments
FROM regional_caseload
WHERE starts_with(report_month, '2024')
  AND agency_id NOT IN (SELECT agency_id FROM eligibility_validation_report WHERE status = 'FAIL')
