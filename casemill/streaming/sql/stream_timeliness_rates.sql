SELECT agency_id, reporting_month, processing_type, count(*) AS region_count,
       sum(disposed_count)::BIGINT AS total_disposed, sum(timely_count)::BIGINT AS total_timely,
       total_timely / nullif(total_disposed, 0) AS timeliness_rate
FROM (
    SELECT * FROM timeliness_staged
    WHERE regexp_full_match(reporting_month, '\d{4}-(0[1-9]|1[0-2])')
      AND processing_type IN ('Applications', 'Redeterminations')
      AND regexp_full_match(region_code, '0[13-8]|1[01]|02/09')
    QUALIFY row_number() OVER (
        PARTITION BY agency_id, reporting_month, processing_type, region_code
        ORDER BY loaded_at DESC, disposed_count DESC NULLS LAST, timely_count DESC NULLS LAST
    ) = 1
)
GROUP BY agency_id, reporting_month, processing_type
