-- Each branch adds the failed rows of some rules; an agency without rows to judge gets zeros.
-- uses: cleaned_caseload as eligibility_staged, timeliness_typed_rows as timeliness_staged
-- uses: eligibility_validation_report, timeliness_validation_report, timeliness_total_reconciliation
WITH counts(dataset, agency_id, rule, amount) AS (
    SELECT DISTINCT 'eligibility', agency_id,
           unnest(['NOT_EMPTY', 'TYPE_CONVERSION', 'COUNTY_NAME_REQUIRED', 'REPORT_MONTH_REQUIRED',
                   'REQUIRED_NUMERIC_FIELDS', 'NON_NEGATIVE_VALUES', 'VALID_REPORTING_ENTITY']), 0
    FROM eligibility_bronze
    UNION ALL SELECT 'eligibility', agency_id, 'NOT_EMPTY', count(*) FROM classified_caseload
              GROUP BY agency_id HAVING NOT bool_or(kind = 'kept')
    UNION ALL SELECT 'eligibility', agency_id, 'TYPE_CONVERSION', 1 FROM eligibility_staged WHERE error_columns <> ''
    UNION ALL SELECT 'eligibility', agency_id, rule, failed_rows FROM eligibility_validation_report
    UNION ALL
    SELECT DISTINCT 'timeliness', agency_id,
           unnest(['WORKBOOK_LAYOUT', 'TYPE_CONVERSION', 'REQUIRED_FIELDS', 'SOURCE_PERCENT_WARNING',
                   'NON_NEGATIVE_COUNTS', 'COUNT_RELATIONSHIP', 'ZERO_DENOMINATOR', 'PROCESSING_TYPE',
                   'REGION_WARNING', 'PERCENT_RECONCILIATION', 'GRAIN_UNIQUENESS', 'TOTAL_RECONCILIATION']), 0
    FROM timeliness_bronze
    UNION ALL SELECT 'timeliness', agency_id, 'WORKBOOK_LAYOUT', 1 FROM timeliness_workbook_structure
              WHERE status <> 'OK'
    UNION ALL SELECT 'timeliness', agency_id, 'TYPE_CONVERSION', 1 FROM timeliness_staged WHERE conversion_error
    UNION ALL SELECT 'timeliness', agency_id, 'TOTAL_RECONCILIATION', 1 FROM timeliness_total_reconciliation
              WHERE outcome = 'MISMATCH'
    UNION ALL SELECT 'timeliness', agency_id, rule, failed_rows FROM timeliness_validation_report
)
SELECT dataset, agency_id, rule,
       CASE WHEN rule = 'TOTAL_RECONCILIATION' THEN 'PROFILE'
            WHEN sum(amount) = 0 THEN 'PASS'
            WHEN ends_with(rule, 'WARNING') THEN 'WARNING'
            ELSE 'FAIL' END AS status,
       sum(amount)::BIGINT AS failed_rows
FROM counts
GROUP BY dataset, agency_id, rule
