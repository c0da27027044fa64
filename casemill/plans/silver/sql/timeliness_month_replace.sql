SELECT agency_id, reporting_month, processing_type, region_code, disposed_count, timely_count, source_percent,
       source_file, loaded_at,
       dense_rank() OVER (PARTITION BY agency_id, reporting_month ORDER BY loaded_at, source_file) - 1 AS replaced_loads
FROM timeliness_staged
WHERE regexp_full_match(reporting_month, '\d{4}-(0[1-9]|1[0-2])')
QUALIFY rank() OVER (PARTITION BY agency_id, reporting_month ORDER BY loaded_at DESC, source_file DESC) = 1
