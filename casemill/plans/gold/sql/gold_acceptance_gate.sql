-- Each branch adds to a check's balance; a population check subtracts what it expects.
-- uses: gold_dim_county, gold_fact_processing, gold_fact_caseload, gold_unresolved_members, caseload_fact_exceptions
WITH reported AS (
    SELECT agency_id, reporting_month FROM timeliness_staged
    UNION SELECT agency_id, report_month FROM eligibility_staged
    UNION SELECT agency_id, NULL FROM county_reference
), agencies AS (
    SELECT agency_id, count(*) FILTER (regexp_full_match(reporting_month, '\d{4}-(0[1-9]|1[0-2])')) AS months
    FROM reported GROUP BY ALL
), balances(agency_id, check_name, amount) AS (
    SELECT agency_id, unnest(['DUPLICATE_FIPS', 'NULL_COUNTY_KEYS', 'UNRESOLVED_MEMBERS', 'PROCESSING_GRAIN',
                              'CASELOAD_GRAIN', 'PROCESSING_TYPE', 'PROCESSING_COUNTS', 'NEGATIVE_MEASURES',
                              'AGE_BANDS', 'PROCESSING_POPULATION', 'CASELOAD_POPULATION',
                              'CASELOAD_RECONCILIATION']), 0
    FROM agencies
    UNION ALL SELECT agency_id, 'DUPLICATE_FIPS', 1 FROM gold_dim_county
              GROUP BY agency_id, county_fips HAVING count(county_fips) > 1
    UNION ALL SELECT agency_id, 'NULL_COUNTY_KEYS', 1 FROM gold_dim_county
              WHERE county_fips IS NULL OR region_key IS NULL
    UNION ALL SELECT agency_id, 'UNRESOLVED_MEMBERS', 1 FROM gold_unresolved_members
    UNION ALL SELECT agency_id, 'PROCESSING_GRAIN', 1 FROM gold_fact_processing
              GROUP BY agency_id, region_key, month_key, processing_type HAVING count(*) > 1
    UNION ALL SELECT agency_id, 'CASELOAD_GRAIN', 1 FROM gold_fact_caseload
              GROUP BY agency_id, county_key, month_key HAVING count(*) > 1
    UNION ALL SELECT agency_id, 'PROCESSING_TYPE', 1 FROM gold_fact_processing
              WHERE processing_type NOT IN ('Applications', 'Redeterminations') GROUP BY agency_id, processing_type
    UNION ALL SELECT agency_id, 'PROCESSING_COUNTS', 1 FROM gold_fact_processing
              WHERE disposed_count < 0 OR timely_count < 0 OR timely_count > disposed_count
    UNION ALL SELECT agency_id, 'NEGATIVE_MEASURES', 1 FROM caseload_fact_exceptions WHERE negative_measure
    UNION ALL SELECT agency_id, 'AGE_BANDS', 1 FROM caseload_fact_exceptions WHERE age_mismatch
    UNION ALL SELECT agency_id, 'PROCESSING_POPULATION', 1 FROM gold_fact_processing
    UNION ALL SELECT agency_id, 'PROCESSING_POPULATION', -20 * months FROM agencies
    UNION ALL SELECT agency_id, 'CASELOAD_POPULATION', 1 FROM gold_fact_caseload
    UNION ALL SELECT agency_id, 'CASELOAD_POPULATION', -months FROM gold_dim_county JOIN agencies USING (agency_id)
    UNION ALL SELECT agency_id, 'CASELOAD_RECONCILIATION', 1 FROM gold_fact_caseload
    UNION ALL SELECT agency_id, 'CASELOAD_RECONCILIATION', -1 FROM eligibility_staged
)
SELECT agency_id, check_name, abs(sum(amount))::BIGINT AS violations,
       CASE WHEN violations > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM balances
GROUP BY agency_id, check_name
