-- Adding half the divisor before an integer division rounds half away from zero.
-- uses: processing_facts
WITH totals AS (
    SELECT agency_id, year, count(*) AS row_count, sum(disposed_count) AS disposed, sum(timely_count) AS timely,
           CASE WHEN disposed > 0 THEN disposed END AS divisor, 100 * timely - 95 * disposed AS gap
    FROM processing_facts
    WHERE processing_type = 'Applications'
    GROUP BY agency_id, year
)
SELECT agency_id, year, row_count, disposed::BIGINT AS total_disposed, timely::BIGINT AS total_timely,
       (sign(timely) * ((2000 * abs(timely) + divisor) // (2 * divisor))::BIGINT * 0.1)::DECIMAL(18, 1)
           AS timeliness_pct,
       (sign(gap) * ((200 * abs(gap) + divisor) // (2 * divisor))::BIGINT * 0.01)::DECIMAL(18, 2) AS gap_points
FROM totals
