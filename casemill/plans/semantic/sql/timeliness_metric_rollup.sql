-- uses: semantic_processing_metrics
SELECT agency_id, processing_type, coalesce(region_code, 'ALL') AS geography,
       coalesce(reporting_month, year_text || '-' || quarter, year_text) AS period, count(*) AS fact_rows,
       sum(disposed_count)::BIGINT AS total_disposed, sum(timely_count)::BIGINT AS total_timely,
       total_timely / nullif(total_disposed, 0) AS timeliness_rate
FROM (SELECT *, left(reporting_month, 4) AS year_text FROM semantic_processing_metrics)
GROUP BY agency_id, processing_type, ROLLUP (region_code), year_text, ROLLUP (quarter, reporting_month)
