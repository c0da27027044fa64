-- Each staged processing row with the lists of blocking rules and of warnings that it breaks.
WITH prepared AS (
    SELECT *, CASE WHEN NOT isnan(source_percent) THEN source_percent END AS share,
           regexp_replace(region_code, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS unit,
           regexp_replace(processing_type, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS kind,
           unit IN ('CCC', 'DATA INT', 'MEPD', 'PERFORMANC', 'ST OFFICE', 'VIC', 'UNKNOWN') AS is_office,
           bool_or(is_office) OVER (PARTITION BY agency_id) AS has_offices,
           count(*) OVER (PARTITION BY agency_id, reporting_month, processing_type, region_code) AS copies
    FROM timeliness_staged
)
SELECT *, [rule FOR rule IN [
    CASE WHEN processing_type IS NULL OR region_code IS NULL OR reporting_month IS NULL
           OR (disposed_count IS NULL OR timely_count IS NULL) AND upper(region_code) <> 'MEPD'
         THEN 'REQUIRED_FIELDS' END,
    CASE WHEN disposed_count < 0 OR timely_count < 0 THEN 'NON_NEGATIVE_COUNTS' END,
    CASE WHEN timely_count > disposed_count THEN 'COUNT_RELATIONSHIP' END,
    CASE WHEN disposed_count = 0 AND timely_count > 0 THEN 'ZERO_DENOMINATOR' END,
    CASE WHEN kind IS NULL OR kind NOT IN ('Applications', 'Redeterminations') THEN 'PROCESSING_TYPE' END,
    CASE WHEN disposed_count > 0 AND abs(timely_count / nullif(disposed_count, 0) - share) > 0.00005
         THEN 'PERCENT_RECONCILIATION' END,
    CASE WHEN copies > 1 THEN 'GRAIN_UNIQUENESS' END
] IF rule IS NOT NULL] AS broken, [rule FOR rule IN [
    CASE WHEN share IS NULL THEN 'SOURCE_PERCENT_WARNING' END,
    CASE WHEN is_office OR NOT has_offices AND NOT regexp_full_match(unit, '\d\d(/\d\d)?') THEN 'REGION_WARNING' END
] IF rule IS NOT NULL] AS warnings
FROM prepared
