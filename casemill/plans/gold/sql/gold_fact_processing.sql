-- uses: processing_facts
SELECT agency_id, region_key, month_key, processing_type, disposed_count, timely_count FROM processing_facts
