-- uses: gold_fact_processing, gold_fact_caseload, semantic_processing_metrics, semantic_caseload_metrics
WITH stacked(agency_id, view_name, side, volume, other, payments, grain, is_violation) AS (
    SELECT agency_id, 'caseload', 'view', case_count, eligible_individual_count, total_payments,
           [county_key::VARCHAR, month_key::VARCHAR],
           region_code = '02/09' OR eligible_individual_count <> eligible_under_5_count + eligible_5_17_count
               + eligible_18_59_count + eligible_60_64_count + eligible_65_plus_count
    FROM semantic_caseload_metrics
    UNION ALL
    SELECT agency_id, 'caseload', 'gold', case_count, eligible_individual_count, total_payments, NULL, NULL
    FROM gold_fact_caseload
    UNION ALL
    SELECT agency_id, 'processing', 'view', disposed_count, timely_count, NULL,
           [region_key::VARCHAR, month_key::VARCHAR, processing_type],
           processing_type = 'Redeterminations'
               AND (benchmark_rate IS NOT NULL OR benchmark_gap IS NOT NULL OR benchmark_status IS NOT NULL)
    FROM semantic_processing_metrics
    UNION ALL
    SELECT agency_id, 'processing', 'gold', disposed_count, timely_count, NULL, NULL, NULL FROM gold_fact_processing
)
SELECT agency_id, view_name,
       count(*) FILTER (side = 'gold') AS gold_rows, count(*) FILTER (side = 'view') AS semantic_rows,
       sum(volume) FILTER (side = 'gold')::BIGINT AS gold_volume,
       sum(volume) FILTER (side = 'view')::BIGINT AS semantic_volume,
       sum(other) FILTER (side = 'gold')::BIGINT AS gold_second,
       sum(other) FILTER (side = 'view')::BIGINT AS semantic_second,
       sum(payments) FILTER (side = 'gold') AS gold_payments, sum(payments) FILTER (side = 'view') AS semantic_payments,
       count(*) FILTER (side = 'view' AND occurrence = 2) AS duplicate_grains,
       count(*) FILTER (side = 'view' AND volume = 0) AS zero_denominator_rows,
       count(*) FILTER (is_violation) AS rule_violations,
       CASE WHEN (gold_rows, gold_volume, gold_second, gold_payments)
                 IS DISTINCT FROM (semantic_rows, semantic_volume, semantic_second, semantic_payments)
              OR duplicate_grains > 0 OR rule_violations > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM (SELECT *, row_number() OVER (PARTITION BY agency_id, view_name, grain) AS occurrence FROM stacked)
GROUP BY agency_id, view_name
