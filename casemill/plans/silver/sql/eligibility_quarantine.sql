-- uses: caseload_breaches
SELECT agency_id, source_file, loaded_at, report_month, county_name, case_count, eligible_individual_count,
       total_payments, array_to_string(broken, ',') AS failed_rules
FROM caseload_breaches
WHERE len(broken) > 0
