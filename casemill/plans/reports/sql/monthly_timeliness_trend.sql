-- uses: processing_facts
SELECT agency_id, reporting_month, processing_type, count(*) AS row_count,
       sum(disposed_count)::BIGINT AS total_disposed, sum(timely_count)::BIGINT AS total_timely,
       total_timely / nullif(total_disposed, 0) AS timeliness_rate,
       (sign(total_timely) * sign(total_disposed) * 0.1
        * ((2000 * abs(total_timely) + abs(total_disposed)) // nullif(2 * abs(total_disposed), 0)))::DECIMAL(18, 1)
           AS timeliness_pct,
       CASE WHEN processing_type = 'Applications' AND timeliness_rate >= 0.95 THEN 'Meets Benchmark'
            WHEN processing_type = 'Applications' AND timeliness_rate < 0.95 THEN 'Below Benchmark' END
           AS benchmark_status
FROM processing_facts
GROUP BY agency_id, reporting_month, processing_type
