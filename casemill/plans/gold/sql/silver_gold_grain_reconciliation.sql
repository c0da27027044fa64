-- uses: processing_facts
WITH silver AS (
    SELECT agency_id, region_code, reporting_month, processing_type,
           sum(disposed_count)::BIGINT AS disposed, sum(timely_count)::BIGINT AS timely
    FROM timeliness_staged WHERE regexp_full_match(region_code, '0[13-8]|1[01]|02/09') GROUP BY ALL
), gold AS (
    SELECT agency_id, region_code, reporting_month, processing_type,
           sum(disposed_count)::BIGINT AS disposed, sum(timely_count)::BIGINT AS timely
    FROM processing_facts WHERE loaded_at < TIMESTAMP '2025-01-10' GROUP BY ALL
)
SELECT silver.* EXCLUDE (disposed, timely), silver.disposed AS silver_disposed, gold.disposed AS gold_disposed,
       silver.timely AS silver_timely, gold.timely AS gold_timely,
       CASE WHEN gold.agency_id IS NULL THEN 'SILVER_ONLY' ELSE 'BOTH' END AS presence
FROM silver
LEFT JOIN gold
    ON gold.agency_id = silver.agency_id AND gold.region_code = silver.region_code
   AND gold.reporting_month = silver.reporting_month
   AND gold.processing_type IS NOT DISTINCT FROM silver.processing_type
WHERE presence <> 'BOTH' OR silver.disposed IS DISTINCT FROM gold.disposed OR silver.timely IS DISTINCT FROM gold.timely
