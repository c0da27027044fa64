-- uses: report_figures
SELECT agency_id, source_file, processing_type, count(*) FILTER (role = 'detail') AS detail_rows,
       coalesce(sum(disposed_count) FILTER (role = 'detail'), 0)::BIGINT AS detail_disposed,
       coalesce(sum(timely_count) FILTER (role = 'detail'), 0)::BIGINT AS detail_timely,
       max(disposed_count) FILTER (role = 'total') AS total_disposed,
       max(timely_count) FILTER (role = 'total') AS total_timely,
       total_disposed - detail_disposed AS disposed_difference, total_timely - detail_timely AS timely_difference,
       CASE WHEN total_disposed IS NULL OR total_timely IS NULL THEN 'NO_TOTAL'
            WHEN disposed_difference = 0 AND timely_difference = 0 THEN 'MATCH'
            ELSE 'MISMATCH' END AS outcome
FROM report_figures
WHERE processing_type IS NOT NULL
GROUP BY agency_id, source_file, processing_type
