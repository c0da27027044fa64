-- uses: caseload_breaches
SELECT agency_id, rule, CASE WHEN bool_or(list_contains(broken, rule)) THEN 'FAIL' ELSE 'PASS' END AS status,
       count(*) FILTER (list_contains(broken, rule)) AS failed_rows
FROM (
    SELECT agency_id, broken, unnest(['COUNTY_NAME_REQUIRED', 'REPORT_MONTH_REQUIRED', 'REQUIRED_NUMERIC_FIELDS',
                                      'NON_NEGATIVE_VALUES', 'VALID_REPORTING_ENTITY']) AS rule
    FROM caseload_breaches
)
GROUP BY agency_id, rule
