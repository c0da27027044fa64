-- uses: processing_breaches
SELECT agency_id, rule,
       CASE WHEN rule = 'TOTAL_RECONCILIATION' THEN 'PROFILE'
            WHEN NOT bool_or(list_contains(found, rule)) THEN 'PASS'
            WHEN ends_with(rule, 'WARNING') THEN 'WARNING'
            ELSE 'FAIL' END AS status,
       count(*) FILTER (list_contains(found, rule)) AS failed_rows
FROM (
    SELECT agency_id, broken || warnings AS found,
           unnest(['REQUIRED_FIELDS', 'SOURCE_PERCENT_WARNING', 'NON_NEGATIVE_COUNTS', 'COUNT_RELATIONSHIP',
                   'ZERO_DENOMINATOR', 'PROCESSING_TYPE', 'REGION_WARNING', 'PERCENT_RECONCILIATION',
                   'GRAIN_UNIQUENESS', 'TOTAL_RECONCILIATION']) AS rule
    FROM processing_breaches
)
GROUP BY agency_id, rule
