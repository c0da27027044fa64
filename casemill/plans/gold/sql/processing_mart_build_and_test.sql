-- uses: gold_dim_month, gold_dim_region, gold_fact_processing
WITH results(model, test_name, column_name, failures) AS (
    SELECT 'dim_month', 'not_null', name, value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(['month_key', 'reporting_month'])) FROM gold_dim_month)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'dim_region', 'not_null', name, value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(['region_key', 'region_code'])) FROM gold_dim_region)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'fact_processing', 'not_null', name, value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE agency_id)) FROM gold_fact_processing)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'dim_month', 'unique', 'month_key', count(*)
    FROM (SELECT 1 FROM gold_dim_month GROUP BY month_key HAVING count(month_key) > 1)
    UNION ALL
    SELECT 'dim_month', 'unique', 'reporting_month', count(*)
    FROM (SELECT 1 FROM gold_dim_month GROUP BY reporting_month HAVING count(reporting_month) > 1)
    UNION ALL
    SELECT 'dim_region', 'unique', 'region_key', count(*)
    FROM (SELECT 1 FROM gold_dim_region GROUP BY agency_id, region_key HAVING count(region_key) > 1)
    UNION ALL
    SELECT 'dim_region', 'unique', 'region_code', count(*)
    FROM (SELECT 1 FROM gold_dim_region GROUP BY agency_id, region_code HAVING count(region_code) > 1)
    UNION ALL
    SELECT 'fact_processing', 'relationships', 'region_key', count(region_key)
    FROM gold_fact_processing ANTI JOIN gold_dim_region USING (agency_id, region_key)
    UNION ALL
    SELECT 'fact_processing', 'relationships', 'month_key', count(month_key)
    FROM gold_fact_processing ANTI JOIN gold_dim_month USING (month_key)
    UNION ALL
    SELECT 'fact_processing', 'counts_valid', '*', count(*)
    FROM gold_fact_processing WHERE disposed_count < 0 OR timely_count < 0 OR timely_count > disposed_count
    UNION ALL
    SELECT 'fact_processing', 'grain_unique', '*', count(*)
    FROM (SELECT 1 FROM gold_fact_processing
          GROUP BY agency_id, region_key, month_key, processing_type HAVING count(*) > 1)
)
SELECT *, CASE WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM results
