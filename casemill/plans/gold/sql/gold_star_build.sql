-- uses: gold_acceptance_gate, gold_dim_region, gold_dim_county, gold_fact_processing, gold_fact_caseload
WITH verdicts AS (
    SELECT agency_id, count(*) FILTER (status = 'FAIL') AS failed_checks, failed_checks = 0 AS published
    FROM gold_acceptance_gate GROUP BY agency_id
), built AS (
    SELECT agency_id, 'region' AS model FROM gold_dim_region
    UNION ALL BY NAME SELECT agency_id, 'county' AS model FROM gold_dim_county
    UNION ALL BY NAME SELECT agency_id, 'processing' AS model, disposed_count FROM gold_fact_processing
    UNION ALL BY NAME SELECT agency_id, 'caseload' AS model, total_payments FROM gold_fact_caseload
)
SELECT verdicts.*, count(*) FILTER (model = 'region') AS region_rows, count(*) FILTER (model = 'county') AS county_rows,
       count(*) FILTER (model = 'processing') AS processing_rows, count(*) FILTER (model = 'caseload') AS caseload_rows,
       sum(disposed_count)::BIGINT AS total_disposed, sum(total_payments) AS total_payments
FROM verdicts LEFT JOIN built ON built.agency_id = verdicts.agency_id AND published
GROUP BY ALL
