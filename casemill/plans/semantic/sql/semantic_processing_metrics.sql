-- uses: processing_facts, gold_dim_month
SELECT agency_id, region_key, month_key, region_code, 'Region ' || region_code AS region_name,
       gold_dim_month.* EXCLUDE (month_key), processing_type, disposed_count, timely_count,
       timely_count / nullif(disposed_count, 0) AS timeliness_rate,
       CASE WHEN processing_type = 'Applications' THEN 0.95::DOUBLE END AS benchmark_rate,
       CASE WHEN disposed_count > 0 THEN timeliness_rate - benchmark_rate END AS benchmark_gap,
       CASE WHEN processing_type <> 'Applications' THEN NULL
            WHEN disposed_count = 0 THEN NULL
            WHEN timeliness_rate >= 0.95 THEN 'Meets Benchmark'
            ELSE 'Below Benchmark' END AS benchmark_status
FROM processing_facts JOIN gold_dim_month USING (month_key)
