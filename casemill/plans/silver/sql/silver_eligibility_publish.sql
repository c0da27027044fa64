-- uses: cleaned_caseload as eligibility_staged, caseload_breaches
SELECT * EXCLUDE (error_columns, broken)
FROM caseload_breaches
QUALIFY bool_and(error_columns = '' AND len(broken) = 0) OVER (PARTITION BY agency_id)
