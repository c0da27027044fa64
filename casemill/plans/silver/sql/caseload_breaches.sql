-- Each staged caseload row with the list of rules that it breaks.
-- uses: county_labels
SELECT staged.*, [rule FOR rule IN [
    CASE WHEN county_name IS NULL THEN 'COUNTY_NAME_REQUIRED' END,
    CASE WHEN regexp_full_match(report_month, '\d{4}-(0[1-9]|1[0-2])') IS NOT TRUE THEN 'REPORT_MONTH_REQUIRED' END,
    CASE WHEN case_count IS NULL OR eligible_individual_count IS NULL OR total_payments IS NULL
         THEN 'REQUIRED_NUMERIC_FIELDS' END,
    CASE WHEN case_count < 0 OR eligible_individual_count < 0 OR total_payments < 0 THEN 'NON_NEGATIVE_VALUES' END,
    CASE WHEN is_listed IS NULL THEN 'VALID_REPORTING_ENTITY' END
] IF rule IS NOT NULL] AS broken
FROM eligibility_staged AS staged
LEFT JOIN county_labels
    ON county_labels.agency_id = staged.agency_id
   AND label = upper(regexp_replace(county_name, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'))
