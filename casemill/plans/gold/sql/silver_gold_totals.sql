-- uses: caseload_facts, processing_facts
WITH caseload AS (
    SELECT agency_id, side, count(*)::DECIMAL(38, 2) AS row_count,
           sum(COLUMNS('_count$|^total_payments$'))::DECIMAL(38, 2)
    FROM (
        SELECT *, 'silver' AS side FROM eligibility_staged
        UNION ALL BY NAME
        SELECT *, 'gold' AS side FROM caseload_facts
    )
    GROUP BY agency_id, side
), processing AS (
    SELECT agency_id, side, count(*)::DECIMAL(38, 2) AS row_count, sum(COLUMNS('_count$'))::DECIMAL(38, 2)
    FROM (
        SELECT *, 'silver' AS side FROM timeliness_staged WHERE regexp_full_match(region_code, '0[13-8]|1[01]|02/09')
        UNION ALL BY NAME
        SELECT *, 'gold' AS side FROM processing_facts
    )
    GROUP BY agency_id, side
)
SELECT dataset, agency_id, measure, max(value) FILTER (side = 'silver') AS silver_value,
       coalesce(max(value) FILTER (side = 'gold'), CASE WHEN measure = 'row_count' THEN 0 END) AS gold_value,
       silver_value IS NOT DISTINCT FROM gold_value AS reconciled
FROM (
    SELECT 'eligibility' AS dataset, *
    FROM caseload UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (agency_id, side))))
    UNION ALL
    SELECT 'timeliness', *
    FROM processing UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (agency_id, side))))
)
GROUP BY dataset, agency_id, measure
