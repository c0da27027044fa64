-- uses: processing_breaches
SELECT agency_id, source_file, loaded_at, reporting_month, processing_type, region_code, disposed_count,
       timely_count, source_percent, array_to_string(broken, ',') AS failed_rules
FROM processing_breaches
WHERE len(broken) > 0
