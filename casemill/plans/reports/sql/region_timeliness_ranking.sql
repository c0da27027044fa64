-- uses: processing_facts
SELECT agency_id, year, region_code, count(*) AS row_count,
       sum(disposed_count)::BIGINT AS total_disposed, sum(timely_count)::BIGINT AS total_timely,
       (sign(total_timely) * sign(total_disposed) * 0.1
        * ((2000 * abs(total_timely) + abs(total_disposed)) // nullif(2 * abs(total_disposed), 0)))::DECIMAL(18, 1)
           AS timeliness_pct,
       total_disposed - total_timely AS late_cases,
       row_number() OVER (
           PARTITION BY agency_id, year ORDER BY total_timely / nullif(total_disposed, 0) NULLS LAST, region_code
       )::INTEGER AS rate_rank,
       row_number() OVER (PARTITION BY agency_id, year ORDER BY late_cases DESC NULLS LAST, region_code)::INTEGER
           AS late_rank
FROM processing_facts
WHERE processing_type = 'Applications'
GROUP BY agency_id, year, region_code
