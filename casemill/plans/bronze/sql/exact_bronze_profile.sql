-- The Bronze profile, with the true number of distinct values in place of its estimate.
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (regexp_full_match(value, '[\t-\r\x{85}\pZ]*')) AS blank_count,
       min(value) AS min_value, max(value) AS max_value, max(length(value)) AS max_length,
       count(DISTINCT value) AS distinct_count
FROM (
    SELECT 'eligibility_bronze' AS table_name, column_name, value
    FROM eligibility_bronze UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (agency_id, row_idx))))
    UNION ALL
    SELECT 'timeliness_bronze', column_name, value
    FROM timeliness_bronze UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (agency_id, row_idx))))
)
GROUP BY ALL
