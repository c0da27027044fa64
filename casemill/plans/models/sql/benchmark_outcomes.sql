-- The exact part of the risk scores: which regions are scored, their last rate and what then happened.
SELECT agency_id, region_code, max(rate) FILTER (reporting_month = '2024-11') AS last_rate,
       max(rate) FILTER (reporting_month = '2024-12') < 0.95 AS missed
FROM (
    SELECT agency_id, region_code, reporting_month, sum(timely_count) / sum(disposed_count) AS rate
    FROM timeliness_staged
    WHERE processing_type = 'Applications' AND regexp_full_match(region_code, '0[13-8]|1[01]|02/09')
      AND disposed_count > 0 AND timely_count BETWEEN 0 AND disposed_count
    GROUP BY ALL
)
GROUP BY ALL
HAVING last_rate IS NOT NULL
