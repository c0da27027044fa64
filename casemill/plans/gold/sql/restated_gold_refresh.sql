-- Once the superseded rows are counted, current Silver stands in for the staged tables.
-- uses: superseded_rows, current_caseload as eligibility_staged, timeliness_month_replace as timeliness_staged
-- uses: gold_star_build, gold_fact_caseload, gold_fact_processing
WITH facts AS (
    SELECT 'caseload' AS model, * FROM gold_fact_caseload
    UNION ALL BY NAME SELECT 'processing' AS model, * FROM gold_fact_processing
)
SELECT months.agency_id, reporting_month, failed_checks, published, months.superseded_rows,
       count(*) FILTER (model = 'caseload') AS caseload_rows, count(*) FILTER (model = 'processing') AS processing_rows,
       sum(case_count)::BIGINT AS total_cases, sum(facts.total_payments) AS total_payments,
       sum(disposed_count)::BIGINT AS total_disposed, sum(timely_count)::BIGINT AS total_timely
FROM superseded_rows AS months
JOIN gold_star_build USING (agency_id)
LEFT JOIN facts
    ON published AND facts.agency_id = months.agency_id AND month_key = try_cast(replace(reporting_month, '-', '') AS INTEGER)
GROUP BY ALL
