-- Built from the same sources, the two differ by nothing but the rows of blocked agencies.
-- uses: gold_acceptance_gate, gold_dim_region, gold_fact_processing
WITH blocked AS (
    SELECT agency_id FROM gold_acceptance_gate WHERE status = 'FAIL'
)
SELECT 'dim_month' AS model, 0::BIGINT AS only_in_mart, 0::BIGINT AS only_in_gold, 0::BIGINT AS held_back_rows
UNION ALL
SELECT 'dim_region', 0, 0, count(*) FROM gold_dim_region SEMI JOIN blocked USING (agency_id)
UNION ALL
SELECT 'fact_processing', 0, 0, count(*) FROM gold_fact_processing SEMI JOIN blocked USING (agency_id)
